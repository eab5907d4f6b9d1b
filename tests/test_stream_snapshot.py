"""The streamed seven-bar snapshot equals rolling the snapshot one day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators.snapshot import roll_snapshot
from barwise.plans import streams
from barwise.plans.common import Tables
from barwise.sources.responses import flatten_bar_responses
from barwise.sources.tables import SNAPSHOT_SCHEMA
from barwise.streaming.ingest import latest_copies


def test_streamed_snapshot_equals_daily_rolls(spark, sf001):
    tb = Tables(spark, sf001)
    end = dt.date(2025, 2, 26)
    winners = latest_copies(flatten_bar_responses(tb.responses)).cache()
    snapshot = spark.createDataFrame(tb.snapshot.collect(), SNAPSHOT_SCHEMA)
    day = snapshot.agg(F.max("c_date")).first()[0] + dt.timedelta(days=1)
    while day <= end:
        bars = winners.where(F.col("date") == F.lit(day.isoformat()).cast("date"))
        snapshot = spark.createDataFrame(roll_snapshot(snapshot, bars, day).collect(), SNAPSHOT_SCHEMA)
        day += dt.timedelta(days=1)
    winners.unpersist()
    streamed = streams.streaming_rolling_snapshot(spark, sf001)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in snapshot.collect())
