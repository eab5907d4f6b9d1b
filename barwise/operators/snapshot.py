"""The seven-bar rolling snapshot: each ticker's last bars, newest first.

A snapshot row holds `price`, up to seven elements {d, open, close, volume}
newest first, `c_date` (the day it describes) and `start_date` (the first day
it tracked the ticker).  Rolling it forward by a day is a full outer join of
the previous snapshot with that day's bars, one per ticker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.functions import bar_preference_key, round_half_away

KEEP = 7


def _lit_date(value: str | dt.date | Column) -> Column:
    return value.cast("date") if isinstance(value, Column) else F.lit(str(value)).cast("date")


def _element(date_col: Column) -> Column:
    return F.struct(
        date_col.alias("d"),
        F.col("open").alias("open"),
        F.col("close").alias("close"),
        round_half_away("volume").alias("volume"),
    )


def preferred_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date), the preferred copy (volume, close, open, high, low)."""
    payload = F.struct("open", "close", "volume", "high", "low")
    return (
        bars.groupBy("ticker", "date")
        .agg(F.max_by(payload, bar_preference_key()).alias("bar"))
        .select("ticker", "date", "bar.open", "bar.close", "bar.volume", "bar.high", "bar.low")
    )


def bars_of_day(bars: DataFrame, day: str | dt.date | Column) -> DataFrame:
    """One bar per ticker on `day`, the preferred copy."""
    return preferred_bars(bars.where(F.col("date") == _lit_date(day))).drop("date")


def roll_snapshot(previous: DataFrame, day_bars: DataFrame, day: str | dt.date | Column, keep: int = KEEP) -> DataFrame:
    """Roll every ticker's snapshot forward to `day`.

    With a bar: c_date = day and the new element goes in front, cut to
    `keep`; a ticker new to the snapshot starts on `day` with one element.
    Without a bar: c_date moves one day on and nothing else changes.
    """
    d = _lit_date(day)
    new = day_bars.select("ticker", _element(d).alias("bar"))
    joined = previous.join(new, "ticker", "full_outer")
    has_bar = F.col("bar").isNotNull()
    price = F.when(
        has_bar,
        F.when(F.col("price").isNull(), F.array(F.col("bar"))).otherwise(
            F.slice(F.concat(F.array(F.col("bar")), F.col("price")), 1, keep)
        ),
    ).otherwise(F.col("price"))
    return joined.select(
        "ticker",
        F.when(has_bar, d).otherwise(F.date_add("c_date", 1)).alias("c_date"),
        F.when(has_bar, F.coalesce(F.col("start_date"), d)).otherwise(F.col("start_date")).alias("start_date"),
        price.alias("price"),
    )


def roll_snapshot_through(
    previous: DataFrame,
    daily_bars: DataFrame,
    start: str | dt.date | Column,
    end: str | dt.date | Column,
    keep: int = KEEP,
) -> DataFrame:
    """The snapshot after rolling forward one day at a time through `end`.

    `daily_bars` holds at most one bar per (ticker, date).  A ticker in the
    snapshot takes the bars after its own c_date; a new ticker takes the bars
    from `start`.  Rolling day by day puts each day's bar in front, so the
    result is the new bars newest first, followed by the old elements, cut to
    `keep`; c_date becomes `end` for every ticker.  Only the `keep` newest new
    bars of a ticker can survive, so no more are gathered per ticker.
    """
    e = _lit_date(end)
    first_day = F.coalesce(F.date_add(F.col("c_date"), 1), _lit_date(start))
    after = (
        daily_bars.join(previous.select("ticker", "c_date"), "ticker", "left")
        .where((F.col("date") >= first_day) & (F.col("date") <= e))
    )
    newest = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    kept = after.withColumn("k", F.row_number().over(newest)).where(F.col("k") <= keep)
    fresh = kept.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date").alias("d0"), _element(F.col("date")).alias("e"))), asc=False).alias("fresh"),
    )
    first_new = after.groupBy("ticker").agg(F.min("date").alias("first_new"))
    joined = previous.join(fresh.join(first_new, "ticker"), "ticker", "full_outer")
    fresh_elems = F.transform(F.col("fresh"), lambda x: x["e"])
    price = (
        F.when(F.col("fresh").isNull(), F.col("price"))
        .when(F.col("price").isNull(), F.slice(fresh_elems, 1, keep))
        .otherwise(F.slice(F.concat(fresh_elems, F.col("price")), 1, keep))
    )
    return joined.select(
        "ticker",
        e.alias("c_date"),
        F.coalesce(F.col("start_date"), F.col("first_new")).alias("start_date"),
        price.alias("price"),
    )


def daily_snapshots(
    previous: DataFrame,
    daily_bars: DataFrame,
    first_day: str | dt.date | Column,
    last_day: str | dt.date | Column,
    keep: int = KEEP,
) -> DataFrame:
    """The snapshot of every day from `first_day` to `last_day`, as daily rolls give it.

    `previous` is the snapshot before `first_day`; `daily_bars` holds at most one
    bar per (ticker, date).  A ticker's snapshot changes only on days with a bar,
    so one pass over its bars gives each state, which is then repeated with its
    c_date moving on until the next bar.
    """
    first, last = _lit_date(first_day), _lit_date(last_day)
    by_day = Window.partitionBy("ticker").orderBy("date")
    bars = daily_bars.where(F.col("date").between(first, last)).select(
        "ticker",
        F.col("date").alias("since"),
        F.reverse(F.collect_list(_element(F.col("date"))).over(by_day.rowsBetween(1 - keep, 0))).alias("newest"),
        F.min("date").over(Window.partitionBy("ticker")).alias("first_bar"),
    )
    old = previous.select("ticker", F.col("price").alias("old_price"), F.col("start_date").alias("old_start"))
    price = F.slice(F.concat("newest", F.coalesce("old_price", F.array().cast(previous.schema["price"].dataType))), 1, keep)
    with_bar = bars.join(old, "ticker", "left").select(
        "ticker", "since", F.col("since").alias("c_date"), F.coalesce("old_start", "first_bar").alias("start_date"), price.alias("price")
    )
    without = previous.select("ticker", first.alias("since"), F.date_add("c_date", 1).alias("c_date"), "start_date", "price")
    states = without.withColumn("bar", F.lit(0)).unionByName(with_bar.withColumn("bar", F.lit(1)))
    following = F.lead("since").over(Window.partitionBy("ticker").orderBy("since", "bar"))
    spans = states.withColumn("until", F.coalesce(F.date_sub(following, 1), last)).where(F.col("until") >= F.col("since"))
    return spans.withColumn("run_day", F.explode(F.sequence("since", "until"))).select(
        "run_day", "ticker", F.date_add("c_date", F.datediff("run_day", "since")).alias("c_date"), "start_date", "price"
    )


def snapshot_violations(snapshot: DataFrame) -> DataFrame:
    """Rule violations of each snapshot row, one row per (ticker, rule).

    Rules: 'empty', 'too_many' (more than 7 elements), 'not_newest_first'
    (dates not strictly decreasing), and per element 'after_c_date',
    'before_start', 'bad_open' (NULL or <= 0) and 'null_volume'.
    """
    p = F.col("price")
    n = F.size(p)

    def count(pred) -> Column:
        return F.size(F.filter(p, pred)).cast("bigint")

    ordered_bad = F.exists(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i < n) & ~(F.element_at(p, i)["d"] > F.element_at(p, i + 1)["d"]),
    )
    checks = F.array(
        F.struct(F.lit("empty").alias("rule"), F.when(n == 0, F.lit(1).cast("bigint")).alias("violations")),
        F.struct(F.lit("too_many").alias("rule"), F.when(n > KEEP, F.lit(1).cast("bigint")).alias("violations")),
        F.struct(F.lit("not_newest_first").alias("rule"), F.when((n > 1) & F.coalesce(ordered_bad, F.lit(True)), F.lit(1).cast("bigint")).alias("violations")),
        F.struct(F.lit("after_c_date").alias("rule"), count(lambda e: e["d"] > F.col("c_date")).alias("violations")),
        F.struct(F.lit("before_start").alias("rule"), count(lambda e: e["d"] < F.col("start_date")).alias("violations")),
        F.struct(F.lit("bad_open").alias("rule"), count(lambda e: e["open"].isNull() | (e["open"] <= 0)).alias("violations")),
        F.struct(F.lit("null_volume").alias("rule"), count(lambda e: e["volume"].isNull()).alias("violations")),
    )
    return (
        snapshot.select("ticker", F.explode(checks).alias("c"))
        .select("ticker", "c.rule", "c.violations")
        .where(F.col("violations") > 0)
    )
