"""Load, compaction, snapshot and streaming laws on small built tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest

from barwise.operators.history import compact_history, purge_duplicates
from barwise.operators.snapshot import bars_of_day, roll_snapshot, roll_snapshot_through
from barwise.sources.tables import HISTORY_COLUMNS, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA

D = dt.date


def ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, 14, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)


def body(bars):
    # Vendor bodies are made up for the test.
    return json.dumps({"status": "OK", "results": [{"t": ms(d), "o": c, "c": c, "h": c, "l": c, "v": v} for d, c, v in bars]})


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, t, d0, d1, fetched, 200, body(b)) for i, (t, d0, d1, fetched, b) in enumerate(rows, start=1)],
        RESPONSE_SCHEMA,
    )


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_roll_snapshot_keeps_seven_newest(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    snap = _snapshot(spark, [])
    for d in days[:8]:
        bars = spark.createDataFrame([("AAA", d, 1.0, float(d.day), 10.4, 1.0, 1.0)], "ticker string, date date, open double, close double, volume double, high double, low double")
        snap = spark.createDataFrame(roll_snapshot(snap, bars_of_day(bars, d), d).collect(), SNAPSHOT_SCHEMA)
    row = snap.first()
    assert [e.d for e in row.price] == sorted(days[1:8], reverse=True)
    assert row.start_date == days[0] and row.c_date == days[7] and row.price[0].volume == 10
    empty = spark.createDataFrame([], "ticker string, open double, close double, volume double, high double, low double")
    rolled = roll_snapshot(snap, empty, days[8]).first()
    assert rolled.c_date == days[8] and rolled.price == row.price


def test_roll_through_equals_daily_rolls(spark):
    start = D(2025, 1, 30)
    old = [("AAA", start, D(2025, 1, 1), [(start, 1.0, 1.0, 1)]), ("OLD", start, D(2025, 1, 1), [(start, 2.0, 2.0, 2)])]
    snap = _snapshot(spark, old)
    schema = "ticker string, date date, open double, close double, volume double, high double, low double"
    bars = spark.createDataFrame(
        [("AAA", start + dt.timedelta(days=i), 1.0, float(i), 1.0, 1.0, 1.0) for i in range(1, 10)]
        + [("NEW", D(2025, 2, 3), 3.0, 3.0, 3.0, 3.0, 3.0)],
        schema,
    )
    end = D(2025, 2, 9)
    daily = snap
    d = start + dt.timedelta(days=1)
    while d <= end:
        daily = spark.createDataFrame(roll_snapshot(daily, bars_of_day(bars, d), d).collect(), SNAPSHOT_SCHEMA)
        d += dt.timedelta(days=1)
    through = roll_snapshot_through(snap, bars, start + dt.timedelta(days=1), end)
    assert sorted(tuple(r) for r in through.collect()) == sorted(tuple(r) for r in daily.collect())


def _land(spark, df, scratch, landing, name):
    out = scratch / name
    df.coalesce(1).write.parquet(str(out))
    part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
    shutil.copyfile(out / part, landing / f"{name}.parquet")
