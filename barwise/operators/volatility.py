"""Which stocks are consistently the most volatile, and what do they share?

Daily close-to-close returns are summarised per ticker and month, ranked
against every ticker in the same month, and rolled up per ticker into a
profile and a month-by-month series.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.functions import band, flag, relative_change, safe_div, surrogate_key
from barwise.operators.clean import clean_prices
from barwise.operators.history import compact_as_of, together_by_month
from barwise.operators.quantiles import exact_percentiles, join_null_safe, value_ranks
from barwise.sources.store import fresh_dir, store_rows

TRADING_DAYS_PER_YEAR = 252
HIGH_PERCENTILE = 0.9

# Volatility band by percentile within the month, tried from the top.
VOLATILITY_BANDS = ((0.9, "Very High"), (0.7, "High"), (0.3, "Medium"), (0.1, "Low"))
# How often a ticker is in the top decile, tried from the top.
CONSISTENCY_BANDS = ((0.8, "Consistently High"), (0.5, "Frequently High"), (0.3, "Occasionally High"))


def daily_returns(panel: DataFrame) -> DataFrame:
    """Close-to-close simple return against the ticker's previous row.

    The previous row may be any number of days earlier.  Each ticker's first
    row has no return and is left out.
    """
    return _returns(panel.select("ticker", "trading_date", "close_price"), ["ticker"])


def daily_returns_by_month(panel: DataFrame) -> DataFrame:
    """`daily_returns` of a panel with one row per ticker and day, ready to be stored by month.

    All rows of a ticker's month are in one task.  The last close before a month
    is carried into it from one row per ticker and month, so the daily rows are
    shuffled once.
    """
    closes = panel.select("ticker", "trading_date", "close_price", F.trunc("trading_date", "month").alias("_month"))
    ends = closes.groupBy("ticker", "_month").agg(
        F.max("trading_date").alias("trading_date"), F.max_by("close_price", "trading_date").alias("close_price")
    )
    following = F.lead("_month").over(Window.partitionBy("ticker").orderBy("_month"))
    carried = ends.withColumn("_month", following).where(F.col("_month").isNotNull())
    return _returns(together_by_month(closes.unionByName(carried), F.col("_month")), ["_month", "_group", "ticker"])


def _returns(closes: DataFrame, keys: list[str]) -> DataFrame:
    prev = F.lag("close_price").over(Window.partitionBy(*keys).orderBy("trading_date"))
    return closes.withColumn("prev_close_price", prev).where(F.col("prev_close_price").isNotNull()).select(
        surrogate_key("ticker", "trading_date").alias("return_id"),
        "ticker", "trading_date", "close_price", "prev_close_price",
        safe_div(F.col("close_price") - F.col("prev_close_price"), F.col("prev_close_price")).alias("daily_return"),
        F.year("trading_date").alias("year"),
        F.month("trading_date").alias("month"),
        F.trunc("trading_date", "month").alias("month_date"),
    )


def monthly_volatility(returns: DataFrame, min_days: int = 15, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Risk statistics of daily returns per ticker and month (>= min_days returns).

    The Sharpe ratio is the daily mean over the daily sample standard
    deviation, with no risk-free rate and not annualised; NULL when the
    deviation is 0.
    """
    r = F.col("daily_return")
    m = (
        returns.groupBy("ticker", "month_date")
        .agg(
            F.count(r).alias("trading_days"),
            F.avg(r).alias("avg_daily_return"),
            F.stddev_samp(r).alias("daily_return_stddev"),
            F.min(r).alias("max_daily_loss"),
            F.max(r).alias("max_daily_gain"),
        )
        .where(F.col("trading_days") >= min_days)
    )
    sd = F.col("daily_return_stddev")
    return m.select(
        surrogate_key("ticker", "month_date").alias("volatility_id"),
        "ticker", "month_date", "trading_days", "avg_daily_return", "daily_return_stddev",
        (sd * F.lit(math.sqrt(periods))).alias("annualized_volatility"),
        safe_div(F.col("avg_daily_return"), sd).alias("sharpe_ratio"),
        "max_daily_loss", "max_daily_gain",
        (F.col("max_daily_gain") - F.col("max_daily_loss")).alias("daily_return_range"),
    )


VOLATILITY_COLUMNS = [
    "volatility_id", "ticker", "month_date", "trading_days", "avg_daily_return", "daily_return_stddev",
    "annualized_volatility", "sharpe_ratio", "max_daily_loss", "max_daily_gain", "daily_return_range",
]
BAR_COLUMNS = ["month_open", "month_high", "month_low", "month_close", "month_volume", "monthly_return", "monthly_price_range"]


def volatility_ranks(volatility: DataFrame, bars: DataFrame) -> DataFrame:
    """Rank each ticker's monthly volatility among all tickers of the month.

    Inner join of the volatility and bar months; rank by standard deviation
    descending (ties share a rank, gaps follow), percent rank ascending, and
    a band by that percentile.  A month's ranks are counted over many tasks.
    """
    joined = volatility.select(*VOLATILITY_COLUMNS).join(
        bars.select("ticker", "month_date", *BAR_COLUMNS), ["ticker", "month_date"]
    )
    return _rank_months(joined)


def ranks_from_panel(panel: DataFrame, min_days: int = 15, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """`volatility_ranks` straight from the clean panel."""
    return _rank_months(months_from_panel(panel, min_days, periods))


def months_from_panel(panel: DataFrame, min_days: int = 15, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """The months to rank, with volatility and bars, in one monthly aggregate.

    A month is ranked when it has at least `min_days` returns (volatility)
    and `min_days` bars (monthly bars), which is exactly the inner join of
    the two models.  Computing both from one aggregate over the panel with
    its lagged close reads and compacts history once and needs no join.
    """
    w = Window.partitionBy("ticker").orderBy("trading_date")
    prev = F.lag("close_price").over(w)
    daily = panel.select(
        "ticker", "trading_date", "open_price", "high_price", "low_price", "close_price", "trading_volume",
        safe_div(F.col("close_price") - prev, prev).alias("daily_return"),
    )
    r = F.col("daily_return")
    m = (
        daily.groupBy("ticker", F.trunc("trading_date", "month").alias("month_date"))
        .agg(
            F.count(r).alias("trading_days"),
            F.count("*").alias("bar_days"),
            F.avg(r).alias("avg_daily_return"),
            F.stddev_samp(r).alias("daily_return_stddev"),
            F.min(r).alias("max_daily_loss"),
            F.max(r).alias("max_daily_gain"),
            F.min_by("open_price", "trading_date").alias("month_open"),
            F.max("high_price").alias("month_high"),
            F.min("low_price").alias("month_low"),
            F.max_by("close_price", "trading_date").alias("month_close"),
            F.sum("trading_volume").alias("month_volume"),
        )
        .where((F.col("trading_days") >= min_days) & (F.col("bar_days") >= min_days))
    )
    sd = F.col("daily_return_stddev")
    opened = F.col("month_open")
    return m.select(
        surrogate_key("ticker", "month_date").alias("volatility_id"),
        "ticker", "month_date", "trading_days", "avg_daily_return", "daily_return_stddev",
        (sd * F.lit(math.sqrt(periods))).alias("annualized_volatility"),
        safe_div(F.col("avg_daily_return"), sd).alias("sharpe_ratio"),
        "max_daily_loss", "max_daily_gain",
        (F.col("max_daily_gain") - F.col("max_daily_loss")).alias("daily_return_range"),
        "month_open", "month_high", "month_low", "month_close", "month_volume",
        safe_div(F.col("month_close") - opened, opened).alias("monthly_return"),
        safe_div(F.col("month_high") - F.col("month_low"), opened).alias("monthly_price_range"),
    )


def _rank_months(joined: DataFrame) -> DataFrame:
    # The monthly rows are written once: the ranks are counted from them and joined back.
    # Their keys are long and made of other columns, so they are added at the end.
    spark = joined.sparkSession
    path = fresh_dir(spark, "volatility-months")
    stored = joined.select(*VOLATILITY_COLUMNS[1:], *BAR_COLUMNS)
    stored.write.option("compression", "zstd").parquet(path)
    months = spark.read.schema(stored.schema).parquet(path)
    ranks = value_ranks(months, ["month_date"], "daily_return_stddev")
    ranked = join_null_safe(months, ranks, ["month_date", "daily_return_stddev"]).select(
        surrogate_key("ticker", "month_date").alias("volatility_id"),
        *VOLATILITY_COLUMNS[1:], *BAR_COLUMNS,
        (F.col("total") - F.col("below") - F.col("equal") + 1).cast("int").alias("volatility_rank"),
        F.coalesce(F.try_divide("below", F.col("total") - 1), F.lit(0.0)).alias("volatility_percentile"),
    )
    return ranked.withColumn(
        "volatility_category", band("volatility_percentile", VOLATILITY_BANDS, "Very Low")
    )


def _with_dimension(df: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    # The dimension has one row per symbol; Spark broadcasts it when its
    # measured size is under the broadcast threshold and shuffles otherwise.
    return df.join(dim.select("ticker", *columns), "ticker", "left")


def stock_volatility_profile(ranks: DataFrame, dim: DataFrame, min_months: int = 6, high: float = HIGH_PERCENTILE) -> DataFrame:
    """Per ticker with at least `min_months` ranked months: how often it is in the top decile."""
    per_ticker = (
        ranks.groupBy("ticker")
        .agg(
            F.count("*").alias("months_analyzed"),
            F.count_if(F.col("volatility_percentile") >= high).alias("high_vol_months"),
            F.avg("daily_return_stddev").alias("avg_volatility"),
            F.stddev_samp("daily_return_stddev").alias("volatility_of_volatility"),
            F.avg("monthly_return").alias("avg_monthly_return"),
            F.avg("month_volume").alias("avg_monthly_volume"),
            F.avg("monthly_price_range").alias("avg_monthly_price_range"),
            F.avg("sharpe_ratio").alias("avg_sharpe_ratio"),
            F.max_by("daily_return_stddev", "month_date").alias("latest_volatility"),
            F.max("month_date").alias("latest_month"),
        )
        .where(F.col("months_analyzed") >= min_months)
        .withColumn("high_vol_frequency", F.col("high_vol_months") / F.col("months_analyzed"))
    )
    sharpe = F.col("avg_sharpe_ratio")
    return _with_dimension(per_ticker, dim, ["sector", "industry"]).select(
        "ticker", "sector", "industry", "months_analyzed", "high_vol_months", "avg_volatility",
        "volatility_of_volatility", "high_vol_frequency", "avg_monthly_return", "avg_monthly_volume",
        "avg_monthly_price_range", "avg_sharpe_ratio", "latest_volatility", "latest_month",
        band("high_vol_frequency", CONSISTENCY_BANDS, "Rarely High").alias("volatility_consistency_category"),
        F.when(sharpe > 0.5, "Good").when(sharpe > 0, "Average").otherwise("Poor").alias("risk_adjusted_performance"),
    )


def volatility_timeseries(ranks: DataFrame, dim: DataFrame, high: float = HIGH_PERCENTILE) -> DataFrame:
    """Month-by-month volatility per ticker with changes and peer-relative level.

    Changes compare with 1, 3 and 12 rows earlier (rows, not calendar
    months).  The sector mean includes the row itself; tickers without a
    sector form one peer group.
    """
    w = Window.partitionBy("ticker").orderBy("month_date")
    v = F.col("monthly_volatility")
    months = ranks.withColumns(
        {
            "monthly_volatility": F.col("daily_return_stddev"),
            "is_high_volatility_month": flag(F.col("volatility_percentile") >= high),
        }
    ).select(
        "ticker", "month_date", "monthly_volatility", "annualized_volatility", "sharpe_ratio", "monthly_return", "month_volume",
        "monthly_price_range", "volatility_rank", "volatility_percentile", "volatility_category", "is_high_volatility_month",
        relative_change(v, F.lag(v, 1).over(w)).alias("volatility_mom_change"),
        relative_change(v, F.lag(v, 3).over(w)).alias("volatility_3m_change"),
        relative_change(v, F.lag(v, 12).over(w)).alias("volatility_yoy_change"),
        flag((F.col("is_high_volatility_month") == 1) & (F.lag("is_high_volatility_month").over(w) == 1)).alias(
            "is_consecutive_high_volatility"
        ),
    )
    peers = _with_dimension(ranks, dim, ["sector"]).groupBy("sector", "month_date").agg(F.avg("daily_return_stddev").alias("sector_volatility"))
    # Stored first: Spark then knows how few rows there are, and doesn't shuffle the months to join them.
    peers = store_rows(peers, "sector-months")
    base = _with_dimension(months, dim, ["company_name", "sector", "industry"])
    out = join_null_safe(base, peers, ["sector", "month_date"]).select(
        surrogate_key("ticker", "month_date").alias("volatility_timeseries_id"),
        "ticker", "company_name", "sector", "industry", "month_date",
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month_number"),
        "monthly_volatility", "annualized_volatility", "sharpe_ratio", "monthly_return", "month_volume",
        "monthly_price_range", "volatility_rank", "volatility_percentile", "volatility_category",
        "volatility_mom_change", "volatility_3m_change", "volatility_yoy_change",
        safe_div(v, F.col("sector_volatility")).alias("relative_sector_volatility"),
        "is_high_volatility_month", "is_consecutive_high_volatility",
    )
    mom = F.col("volatility_mom_change")
    trend = F.when(mom > 0.1, "Rising").when(mom < -0.1, "Falling").otherwise("Stable")
    return out.withColumn("volatility_trend", trend).select(
        *[c for c in out.columns if c not in ("is_high_volatility_month", "is_consecutive_high_volatility")],
        "volatility_trend", "is_high_volatility_month", "is_consecutive_high_volatility",
    )


def sector_volatility_summary(profile: DataFrame) -> DataFrame:
    """Per (sector, industry): how many tickers are persistently in the top decile."""
    persistent = F.col("volatility_consistency_category").isin("Consistently High", "Frequently High")
    return (
        profile.groupBy("sector", "industry")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(persistent).alias("persistent_tickers"),
            F.avg("high_vol_frequency").alias("avg_high_vol_frequency"),
            F.avg("avg_volatility").alias("avg_volatility"),
            F.avg("avg_sharpe_ratio").alias("avg_sharpe_ratio"),
        )
        .select(
            "sector", "industry", "tickers", "persistent_tickers",
            (F.col("persistent_tickers") / F.col("tickers")).alias("persistent_share"),
            "avg_high_vol_frequency", "avg_volatility", "avg_sharpe_ratio",
        )
    )


def volatility_streaks(timeseries: DataFrame) -> DataFrame:
    """Maximal runs of consecutive high-volatility rows per ticker.

    A run is numbered by the count of non-high rows before it, so one ordered
    window per ticker suffices.
    """
    w = Window.partitionBy("ticker").orderBy("month_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calm_before = F.sum(1 - F.col("is_high_volatility_month")).over(w)
    return (
        timeseries.select("ticker", "month_date", "is_high_volatility_month", calm_before.alias("run_id"))
        .where(F.col("is_high_volatility_month") == 1)
        .groupBy("ticker", "run_id")
        .agg(
            F.min("month_date").alias("run_start"),
            F.max("month_date").alias("run_end"),
            F.count("*").alias("run_months"),
        )
        .select("ticker", "run_start", "run_end", "run_months")
    )


def top_volatile_per_month(ranks: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """The k most volatile tickers of each month; ties at rank k are all kept."""
    top = ranks.where(F.col("volatility_rank") <= k)
    return _with_dimension(top, dim, ["sector"]).select(
        "month_date", "ticker", "volatility_rank", "daily_return_stddev",
        "annualized_volatility", "monthly_return", "sector",
    )


def volatile_group_overlap(ranks: DataFrame, high: float = HIGH_PERCENTILE) -> DataFrame:
    """For every two ranked months: how many tickers their top volatility groups hold and share.

    Each ticker pairs only its own months in the group, so the work per ticker is
    bounded by the calendar.  `retained_share` is NULL for a month without a group.
    """
    ranked = store_rows(ranks.select("ticker", "month_date", "volatility_percentile"), "ranked-months")
    in_group = F.col("volatility_percentile") >= high
    later = F.col("later_month") > F.col("month_date")
    own_months = ranked.where(in_group).groupBy("ticker").agg(F.collect_set("month_date").alias("months"))
    shared = (
        own_months.select("months", F.explode("months").alias("month_date"))
        .select("month_date", F.explode("months").alias("later_month"))
        .where(later).groupBy("month_date", "later_month").agg(F.count("*").alias("shared"))
    )
    sizes = ranked.groupBy("month_date").agg(F.count_if(in_group).alias("tickers"))
    pairs = (  # one row per calendar month, so all of them fit in one array
        sizes.agg(F.collect_list(F.struct("month_date", "tickers")).alias("months"))
        .select("months", F.inline("months"))
        .select("month_date", "tickers", F.inline("months").alias("later_month", "later_tickers"))
        .where(later)
    )
    out = pairs.join(shared, ["month_date", "later_month"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    return out.select(
        "month_date", "later_month", "tickers", "later_tickers", "shared",
        F.try_divide("shared", "tickers").alias("retained_share"),
    )


def approx_daily_return_quantiles(returns: DataFrame, dim: DataFrame) -> DataFrame:
    """5th, 50th and 95th percentiles of daily returns per sector and month.

    The percentiles are exact for every group, whatever its size, and no group
    is gathered in one task.  Tickers without a sector form one group.
    """
    keys = ["sector", "month_date"]
    grouped = _with_dimension(returns, dim, ["sector"]).select(*keys, "daily_return")
    counts = grouped.groupBy(*keys).agg(F.count("*").alias("n_returns"))
    names = ["p05", "p50", "p95"]
    tails = exact_percentiles(grouped, keys, "daily_return", (0.05, 0.5, 0.95), names)
    return join_null_safe(counts, tails, keys, "left").select(*keys, "n_returns", *names)


def restated_volatility(history: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Monthly volatility that loads after `as_of` changed, added or removed.

    Compares the ranked months computed from the rows loaded by `as_of` with
    those from all rows, for months that had ended by then.  A deviation that
    differs by no more than one part in a billion counts as equal; a ticker whose
    rank moved only because of others has no row.
    """
    day = F.lit(str(as_of)).cast("date")
    ended = history.where(F.col("date") < F.trunc(F.date_add(day, 1), "month"))
    winners = store_rows(compact_as_of(ended, day), "winners-as-of")

    def ranks(side: str, prefix: str) -> DataFrame:
        months = ranks_from_panel(clean_prices(winners.where(F.col(side).isNotNull()).select(f"{side}.*")))
        names = {"daily_return_stddev": "stddev", "volatility_rank": "rank", "volatility_category": "category"}
        return months.select("ticker", "month_date", *[F.col(c).alias(f"{prefix}_{name}") for c, name in names.items()])

    old, new = F.col("old_stddev"), F.col("new_stddev")
    differs = F.abs(old - new) > 1e-9 * F.greatest(F.abs(old), F.abs(new))
    both = ranks("before", "old").join(ranks("now", "new"), ["ticker", "month_date"], "full_outer")
    return both.where(F.coalesce(differs, ~old.eqNullSafe(new))).select(
        "ticker", "month_date", "old_stddev", "new_stddev", "old_rank", "new_rank", "old_category", "new_category"
    )
