"""Loads that continue a stored table, snapshots over several days, and streams over real datasets."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barwise.operators.volume import volume_return_correlation
from barwise.plans import loading, streams
from barwise.plans.common import Tables


def test_daily_loads_continue_one_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "store")
    before = Tables(spark, sf0001).history
    loading.daily_incremental_load(spark, sf0001, "2025-02-03", out).count()
    first = os.stat(f"{out}/history/month=2024-06").st_mtime_ns
    history = loading.daily_incremental_load(spark, sf0001, "2025-02-04", out)
    days = {r[0] for r in history.select("date").distinct().collect()} - {r[0] for r in before.select("date").distinct().collect()}
    assert {dt.date(2025, 2, 3), dt.date(2025, 2, 4)} <= days
    assert os.stat(f"{out}/history/month=2024-06").st_mtime_ns == first


def test_snapshot_keeps_every_ticker_on_a_day_without_bars(spark, sf0001):
    tables = Tables(spark, sf0001)
    rolled = loading.rolling_price_snapshot(spark, sf0001, "2025-02-08")
    expected = {(r.ticker, r.c_date + dt.timedelta(days=1)) for r in tables.snapshot.select("ticker", "c_date").collect()}
    assert {(r.ticker, r.c_date) for r in rolled.collect()} == expected


@pytest.mark.parametrize("job", [streams.streaming_bar_ingest, streams.streaming_duplicate_audit, streams.streaming_latest_close, streams.streaming_monthly_bars, streams.streaming_rolling_snapshot], ids=lambda j: j.__name__)
def test_streams_read_part_files(spark, sf0001, tmp_path, job):
    parts = tmp_path / "parts"
    parts.mkdir()
    for name in os.listdir(sf0001):
        if name != "bar_responses.parquet":
            (parts / name).symlink_to(os.path.join(sf0001, name))
    spark.read.parquet(f"{sf0001}/bar_responses.parquet").repartition(3).write.parquet(f"{parts}/bar_responses.parquet")
    rows = lambda folder: sorted(map(str, job(spark, folder).collect()))
    got = rows(str(parts))
    assert got and got == rows(sf0001)


def test_correlation_is_null_without_variance(spark):
    rows = [("High", 2.0, 0.1, 0.2), ("High", 2.0, 0.3, 0.1), ("Low", 1.0, 0.1, 0.1), ("Low", 3.0, 0.2, None)]
    df = spark.createDataFrame(rows, "volume_spike_category string, volume_ratio_to_6m_avg double, next_1m_return double, next_3m_cumulative_return double")
    out = {r.volume_spike_category: r for r in volume_return_correlation(df).collect()}
    assert out["High"].corr_ratio_next_1m is None and out["High"].corr_ratio_next_3m is None
    assert out["Low"].corr_ratio_next_1m == pytest.approx(1.0) and out["Low"].corr_ratio_next_3m is None
