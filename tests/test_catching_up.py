"""Ranges of days, restated results, split adjustment and forecasts against day-by-day runs and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.learning import next_month_volatility
from barwise.operators.snapshot import bars_of_day, roll_snapshot
from barwise.operators.volatility import restated_volatility
from barwise.plans import analytics, loading
from barwise.plans.common import Tables
from barwise.sources.responses import flatten_bar_responses
from barwise.sources.tables import HISTORY_SCHEMA, SNAPSHOT_SCHEMA

rows_of = lambda df: sorted(map(str, df.collect()))
day = dt.date.fromisoformat


def test_snapshots_equal_daily_rolls_and_continue(spark, sf0001, tmp_path):
    whole = loading.snapshot_history(spark, sf0001, "2025-01-31", "2025-02-12")
    tb = Tables(spark, sf0001)
    bars = flatten_bar_responses(tb.responses).cache()
    snapshot, expected, today = tb.snapshot, [], day("2025-01-31")
    while today <= day("2025-02-12"):
        snapshot = spark.createDataFrame(roll_snapshot(snapshot, bars_of_day(bars, today), today).collect(), SNAPSHOT_SCHEMA)
        expected += rows_of(snapshot.select(F.lit(today).alias("run_day"), "*"))
        today += dt.timedelta(days=1)
    assert rows_of(whole.select("run_day", *SNAPSHOT_SCHEMA.names)) == sorted(expected)
    out = str(tmp_path / "store")
    parts = [rows_of(loading.snapshot_history(spark, sf0001, a, b, out)) for a, b in (("2025-01-31", "2025-02-05"), ("2025-02-06", "2025-02-12"), ("2025-02-04", "2025-02-05"))]
    assert sorted(parts[0] + parts[1]) == rows_of(whole) and set(parts[2]) <= set(parts[0])
    assert loading.snapshot_history(spark, sf0001, "2025-02-10", "2025-02-09").count() == 0


def test_successive_loads_equal_separate_ones(spark, sf0001, tmp_path):
    first, last = "2025-02-11", "2025-02-18"  # both days have rejects
    for name in ("daily", "parts"):
        (tmp_path / name).mkdir()
    for n in range(11, 19):
        daily = loading.daily_incremental_load(spark, sf0001, f"2025-02-{n}", str(tmp_path / "daily"))
    expected = rows_of(daily)
    parts = str(tmp_path / "parts")
    loading.successive_daily_loads(spark, sf0001, first, "2025-02-14", parts)
    assert rows_of(loading.successive_daily_loads(spark, sf0001, None, last, parts)) == expected
    assert rows_of(loading.successive_daily_loads(spark, sf0001, first, last, parts)) == expected
    rejects = [rows_of(spark.read.parquet(str(tmp_path / name / "rejects"))) for name in ("daily", "parts")]
    assert rejects[0] == rejects[1] and len({r.run_date for r in spark.read.parquet(f"{parts}/rejects").collect()}) > 1
    history = Tables(spark, sf0001).history
    assert loading.successive_daily_loads(spark, sf0001, last, first).exceptAll(history).count() == 0


def made_up_history(spark, changed):
    """Two tickers over 60 days; one close of the first is corrected by a later load."""
    start = day("2024-01-01")
    rows = []
    for i in range(60):
        date = start + dt.timedelta(days=i)
        rows += [(t, date, 10.0, 10.0 + (i * k) % 7, 100.0, 20.0, 5.0, 1, date) for k, t in ((3, "A"), (5, "B"))]
    rows += [("A", day("2024-01-20"), 10.0, changed, 100.0, 50.0, 5.0, 1, day("2024-03-15"))]
    return spark.createDataFrame(rows, HISTORY_SCHEMA.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


def test_only_corrected_months_are_restated(spark):
    history = made_up_history(spark, 40.0)
    found = restated_volatility(history, "2024-03-10").collect()
    assert [(r.ticker, r.month_date) for r in found] == [("A", day("2024-01-01"))]
    assert found[0].new_stddev > found[0].old_stddev > 0 and found[0].new_rank == 1
    assert restated_volatility(history, "2024-03-15").count() == 0
    assert restated_volatility(history, "2024-01-30").count() == 0  # January had not ended


def test_restated_months_of_the_tables(spark, sf001):
    assert analytics.restated_volatility(spark, sf001).count() > 0
    assert analytics.restated_volatility(spark, sf001, "2030-01-01").count() == 0


def test_volatility_forecasts_beat_expecting_no_change(spark, sf001):
    volatility = analytics.monthly_volatility(spark, sf001)
    scored = next_month_volatility(volatility).toPandas()
    assert len(scored) == volatility.where("month_date >= '2024-01-01'").count()
    assert (scored.predicted_stddev >= 0).all()
    known = scored.dropna(subset=["next_stddev"])
    error = lambda column: (known[column] - known.next_stddev).abs().mean()
    assert error("predicted_stddev") <= 0.9 * error("current_stddev")


@pytest.mark.parametrize("months", [[], ["2024-02-01"]])
def test_forecasts_without_training_months(spark, months):
    volatility = spark.createDataFrame([("A", day(m), 0.02) for m in months], "ticker string, month_date date, daily_return_stddev double")
    assert [r.predicted_stddev for r in next_month_volatility(volatility).collect()] == pytest.approx([0.02] * len(months))
