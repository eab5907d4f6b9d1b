"""Tail risk of sectors from stored monthly summaries of daily returns.

A summary is a KLL quantile sketch of all returns of one sector in one month.
Sketches merge, so any period's percentiles come from its months' summaries, and
a load renews only the months whose returns it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SKETCH_SIZE = 1000  # keeps the rank error of a percentile well under 0.01
WINDOW_MONTHS = 12
TAILS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def return_summaries(returns: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per sector and month: the number of daily returns and their sketch.

    Tickers missing from the dimension form the NULL sector.
    """
    return (
        returns.where(F.col("daily_return").isNotNull())
        .join(dim.select("ticker", "sector"), "ticker", "left")
        .groupBy("sector", "month_date")
        .agg(F.count("*").alias("n_returns"), F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def rolling_tail_risk(summaries: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Percentiles of a sector's daily returns over the `months` calendar months that end with each of its months."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    windows = (
        summaries.select("sector", "month_date", "n_returns", "sketch", ahead)
        .groupBy("sector", F.add_months("month_date", F.col("ahead")).alias("month_date"))
        .agg(
            F.sum("n_returns").alias("n_returns"),
            F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
            F.min("ahead").alias("latest"),
        )
        .where(F.col("latest") == 0)  # months in which the sector has returns
    )
    tails = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in TAILS.items()}
    return windows.withColumns(tails).select("sector", "month_date", "n_returns", *TAILS)


def month_states(history: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per ticker and month of history: a `state` that changes with its bars or sector.

    `priced` tells whether the month has a valid close.
    """
    close = F.col("close")
    # Summed as decimals, so that equal rows in any order give an equal state.
    row = F.xxhash64("date", "close", "open", "high", "low", "volume", "rn", "upload_d").cast("decimal(20,0)")
    return (
        history.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .groupBy("ticker", F.trunc("date", "month").alias("month_date"))
        .agg(F.sum(row).alias("bars"), F.count_if((close > 0) & ~F.isnan(close)).alias("n_priced"))
        .join(dim.select("ticker", "sector"), "ticker", "left")
        .select("ticker", "month_date", F.xxhash64("bars", "n_priced", "sector").alias("state"), (F.col("n_priced") > 0).alias("priced"))
    )


def months_to_renew(old: DataFrame, new: DataFrame) -> tuple[list, list]:
    """Months whose returns differ between two sets of month states, and the earlier months needed to compute them.

    A month's first return starts from the ticker's last earlier close.  So a
    changed month also changes the ticker's next month with prices, however late.
    Both lists are bounded by the calendar.
    """
    both = new.join(old.select("ticker", "month_date", F.col("state").alias("old_state")), ["ticker", "month_date"], "full_outer")
    earlier = Window.partitionBy("ticker").orderBy("month_date").rowsBetween(Window.unboundedPreceding, -1)
    changed, month = ~F.col("state").eqNullSafe(F.col("old_state")), F.col("month_date")
    placed = both.select(
        "month_date", changed.alias("changed"), F.coalesce("priced", F.lit(False)).alias("priced"),
        F.max(F.when(changed, month)).over(earlier).alias("last_changed"),
        F.max(F.when(F.col("priced"), month)).over(earlier).alias("last_priced"),
    )
    carried = F.col("priced") & F.coalesce(F.col("last_changed") >= F.col("last_priced"), F.col("last_changed").isNotNull())
    months = sorted(r[0] for r in placed.where(F.col("changed") | carried).select("month_date").distinct().collect())
    before = placed.where(month.isin(months) & F.col("last_priced").isNotNull()).select("last_priced").distinct()
    return months, sorted(r[0] for r in before.collect())
