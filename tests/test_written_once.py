"""Stored tables are written once, however they are published or replaced."""

from __future__ import annotations

import datetime as dt
import os
from barwise.operators.volatility import daily_returns, daily_returns_by_month
from barwise.sources import store


def _names(path):
    return {f for _, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_partitions_are_replaced_without_a_second_copy(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    store.write_table(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "v int, p string"), path, ("p",))
    monkeypatch.setattr(store, "fresh_dir", None)  # no work folder is needed
    rows = store.read_stored(spark, path, spark.read.parquet(path).schema)
    store.replace_partitions(spark, rows.where("p IN ('a', 'b') AND v = 1"), path, ("p",), touched=["a", "b"])
    assert sorted(tuple(r) for r in spark.read.schema("v int, p string").parquet(path).collect()) == [(1, "a"), (4, "c")]


def _shuffles(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Repartition")


def test_returns_by_month_carry_the_last_close_over_months_without_bars(spark):
    days = [("A", 1, 30), ("A", 1, 31), ("A", 4, 2), ("A", 4, 3), ("A", 5, 1), ("B", 4, 2), ("B", 5, 2), (None, 1, 2), (None, 3, 1)]
    bars = [(t, dt.date(2024, m, d), 10.0 + i * i) for i, (t, m, d) in enumerate(days)]
    panel = spark.createDataFrame(bars, "ticker string, trading_date date, close_price double")
    got = daily_returns_by_month(panel)
    assert _shuffles(got) == 1
    assert sorted(map(str, got.collect())) == sorted(map(str, daily_returns(panel).collect()))
    assert got.count() == 6
