"""Operators over the appended price history: duplicates, batches, coverage.

History is appended by daily loads, so the same (ticker, date) can be stored
more than once: a second copy inside one batch (`rn` 2), a reload by a later
batch, or an exact repeat from a retried append.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.functions import BAR_VALUE_COLUMNS, bar_preference, bar_preference_key
from barwise.operators.clean import clean_prices
from barwise.sources.tables import HISTORY_COLUMNS

log = logging.getLogger(__name__)


def _lit_date(value: str | dt.date | Column) -> Column:
    return value.cast("date") if isinstance(value, Column) else F.lit(str(value)).cast("date")


def tag_duplicates(batch: DataFrame, load_date: str | dt.date | Column) -> DataFrame:
    """Number the rows of one batch within each (ticker, date) and stamp the load date.

    rn runs from 1 without gaps per key, the preferred copy first (larger
    volume, then close, open, high, low, each descending, NULLs last).
    """
    w = Window.partitionBy("ticker", "date").orderBy(*bar_preference())
    return batch.select(
        "ticker", "date", "open", "close", "volume", "high", "low",
        F.row_number().over(w).cast("bigint").alias("rn"),
        _lit_date(load_date).alias("upload_d"),
    )


def first_copies(batch: DataFrame, load_date: str | dt.date | Column) -> DataFrame:
    """The rn = 1 rows `tag_duplicates` would give, without numbering every copy.

    Picks each key's preferred copy with a partial aggregate, so repeated
    keys are collapsed map-side before any shuffle: a hot key costs no more
    than a cold one.
    """
    payload = F.struct(*BAR_VALUE_COLUMNS)
    return (
        batch.groupBy("ticker", "date")
        .agg(F.max_by(payload, bar_preference_key()).alias("bar"))
        .select(
            "ticker", "date", "bar.open", "bar.close", "bar.volume", "bar.high", "bar.low",
            F.lit(1).cast("bigint").alias("rn"),
            _lit_date(load_date).alias("upload_d"),
        )
    )


def purge_duplicates(history: DataFrame) -> DataFrame:
    """Delete rows whose in-batch ordinal is above 1; a NULL rn survives."""
    return history.where((F.col("rn") <= 1) | F.col("rn").isNull())


def compact_history(history: DataFrame) -> DataFrame:
    """One row per (ticker, date), the newest load winning.

    Rows with a NULL ticker are left out (see `null_ticker_rows`).  Per key the
    row with the latest upload_d wins (NULL oldest); then the preferred bar
    copy; then the smaller rn (NULL last).  Values are output unchanged.

    The winner is chosen by `max_by` over a preference struct, which Spark
    computes as a partial aggregate before the shuffle.
    """
    return (
        history.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.max_by(_stored_row(), _newest_load()).alias("row"))
        .select(*[F.col(f"row.{c}").alias(c) for c in HISTORY_COLUMNS])
    )


def compact_by_month(history: DataFrame) -> DataFrame:
    """`compact_history`, with all rows of a ticker's month in one task.

    Stored rows are shuffled once, as they are.  Monthly models over the result,
    or over a table written from it, then shuffle one row per ticker and month.
    """
    place = ["_month", "_group"]
    placed = together_by_month(history.where(F.col("ticker").isNotNull()), "date", place)
    winners = placed.groupBy(*place, "ticker", "date").agg(F.max_by(_stored_row(), _newest_load()).alias("row"))
    return winners.select(*[F.col(f"row.{c}").alias(c) for c in HISTORY_COLUMNS])


TICKER_GROUPS = 8  # a month's tickers are spread over so many tasks


def together_by_month(rows: DataFrame, date: str | Column, names: Sequence[str] = ("_month", "_group")) -> DataFrame:
    """Rows with their month and a group of tickers as columns `names`, each pair of these in one task."""
    month, group = names
    keyed = rows.withColumns({month: F.trunc(date, "month"), group: F.pmod(F.hash("ticker"), F.lit(TICKER_GROUPS))})
    return keyed.repartition(month, group)


def _stored_row() -> Column:
    # In the order of the preference, so that the two compress as one when shuffled.
    first = ("upload_d", "volume", "close", "open", "high", "low", "rn")
    return F.struct(*[F.col(c) for c in (*first, *[c for c in HISTORY_COLUMNS if c not in first])])


def _newest_load() -> Column:
    return bar_preference_key(leading=[F.col("upload_d")], trailing=[-F.col("rn")])


def compact_as_of(history: DataFrame, as_of: str | dt.date | Column) -> DataFrame:
    """(ticker, date, now, before): the winning row of each key today and as of an earlier load day.

    `before` looks only at rows loaded by `as_of` (a NULL upload_d is the oldest)
    and is NULL if there was none.  Both come from one pass over history.
    """
    known = F.col("upload_d").isNull() | (F.col("upload_d") <= _lit_date(as_of))
    return history.where(F.col("ticker").isNotNull()).groupBy("ticker", "date").agg(
        F.max_by(_stored_row(), _newest_load()).alias("now"),
        F.max_by(_stored_row(), F.when(known, _newest_load())).alias("before"),
    )


def null_ticker_rows(history: DataFrame) -> DataFrame:
    """Quarantine: history rows without a ticker."""
    return history.where(F.col("ticker").isNull())


def clean_daily_panel(history: DataFrame) -> DataFrame:
    """The clean daily panel every model reads: compacted, then cleaned."""
    return clean_prices(compact_history(history))


def audit_duplicates(history: DataFrame) -> DataFrame:
    """One row of duplicate counts; `passed` is the in-batch test (rn > 1 absent).

    Keys repeated across batches are counted but do not fail the audit.  All
    counts come from one partial aggregate per key, then one global fold.
    """
    keyed = F.col("ticker").isNotNull()
    per_key = history.groupBy("ticker", "date").agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("rn") > 1).alias("rn_over_1"),
    )
    return per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("rn_over_1"), F.lit(0)).cast("bigint").alias("rows_rn_over_1"),
        F.count_if(keyed & (F.col("copies") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(keyed, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    ).withColumn("passed", F.col("rows_rn_over_1") == 0)


def audit_batch(batch: DataFrame) -> DataFrame:
    """`audit_duplicates` of a batch as tagging would number it, without numbering it.

    Inside one batch every copy after a key's first gets rn > 1, so those rows
    are the batch's surplus copies; per-key counts (a partial aggregate) give
    every figure, and a hot key costs no more than a cold one.
    """
    per_key = batch.groupBy("ticker", "date").agg(F.count("*").alias("copies"))
    keyed = F.col("ticker").isNotNull()
    out = per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("rows_rn_over_1"),
        F.count_if(keyed & (F.col("copies") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(keyed, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
    return out.withColumn("passed", F.col("rows_rn_over_1") == 0)


def log_audit(audit: DataFrame) -> dict:
    """Log the one-row audit; a failed audit is reported, never raised."""
    row = audit.first()
    counts = row.asDict() if row else {}
    log.info("duplicate audit: %s", counts)
    if counts and not counts.get("passed", True):
        log.warning("duplicate audit found %s rows with rn > 1", counts.get("rows_rn_over_1"))
    return counts


def duplicate_conflicts(history: DataFrame) -> DataFrame:
    """Keys stored more than once whose copies disagree (NULL equals NULL)."""
    version = F.struct("open", "close", "high", "low", "volume")
    return (
        history.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("upload_d").alias("first_upload"),
            F.max("upload_d").alias("last_upload"),
        )
        .where((F.col("copies") > 1) & (F.col("versions") > 1))
    )


def load_batch_summary(history: DataFrame) -> DataFrame:
    """Per load batch (upload_d; legacy NULL rows form one group): size and lateness."""
    return history.groupBy("upload_d").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("rn") > 1).alias("rows_rn_over_1"),
        F.max(F.datediff("upload_d", "date")).alias("max_lag_days"),
    )


def catch_up_fetch_plan(universe: DataFrame, history: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Per universe string, the date range still to fetch to catch up to run_date.

    Fetching runs through run_date + 1 day (today and tomorrow, as the daily
    run asks).  A symbol never loaded starts at 2020-01-01.
    """
    last = history.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.max("date").alias("last_loaded"))
    fetch_to = F.date_add(_lit_date(run_date), 1)
    fetch_from = F.coalesce(F.date_add("last_loaded", 1), F.lit("2020-01-01").cast("date"))
    return (
        universe.select("ticker").distinct()
        .join(last, "ticker", "left")
        .select("ticker", "last_loaded", fetch_from.alias("fetch_from"), fetch_to.alias("fetch_to"))
        .where(F.col("fetch_from") <= F.col("fetch_to"))
    )


def universe_coverage(universe: DataFrame, history: DataFrame, details: DataFrame) -> DataFrame:
    """Listed symbols with their stored bars and details, and unlisted stored symbols."""
    listed = universe.select("ticker").distinct().withColumn("listed", F.lit(True))
    stored = (
        history.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count("*").alias("history_rows"), F.max("date").alias("last_date"))
    )
    described = details.select("ticker").distinct().withColumn("has_details", F.lit(True))
    return (
        listed.join(stored, "ticker", "full_outer")
        .join(described, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
            "last_date",
            F.coalesce("has_details", F.lit(False)).alias("has_details"),
        )
    )


SYMBOL_PATTERN = r"^[A-Z]{1,5}(\.[A-Z]{1,2})?$"


def universe_symbol_anomalies(universe: DataFrame) -> DataFrame:
    """Problems of the hand-kept symbol list, one row per (ticker, reason).

    'repeated': listed more than once; 'case_or_space': differs from its
    upper-cased, trimmed form; 'malformed': that form is not 1 to 5 letters,
    optionally followed by '.' and 1 to 2 letters (two symbols fused together
    fail this).
    """
    per = universe.groupBy("ticker").agg(F.count("*").alias("listed"))
    norm = F.upper(F.trim(F.col("ticker")))
    reasons = F.array(
        F.when(F.col("listed") > 1, F.lit("repeated")),
        F.when(F.col("ticker") != norm, F.lit("case_or_space")),
        F.when(~norm.rlike(SYMBOL_PATTERN), F.lit("malformed")),
    )
    return (
        per.select("ticker", "listed", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .select("ticker", "reason", "listed")
    )


def ohlc_violations(history: DataFrame) -> DataFrame:
    """Stored bars whose high and low do not bracket open and close."""
    o, c, h, lo = (F.col(x) for x in ("open", "close", "high", "low"))
    checked = history.where(
        o.isNotNull() & c.isNotNull() & h.isNotNull() & lo.isNotNull() & (o > 0) & (c > 0) & (h > 0) & (lo > 0)
    )
    violation = (
        F.when(h < F.greatest(o, c), F.lit("high_below_body"))
        .when(lo > F.least(o, c), F.lit("low_above_body"))
        .when(h < lo, F.lit("high_below_low"))
    )
    return checked.withColumn("violation", violation).where(F.col("violation").isNotNull())


def market_day_index(panel: DataFrame) -> DataFrame:
    """Market days (every date any ticker traded), numbered in order.

    day_idx counts from 1; days_after is the number of market days after the
    day.  The set is bounded by the calendar (at most 366 rows a year), not
    by the data volume, so numbering it in one ordered pass is cheap at any
    scale.
    """
    days = panel.select(F.col("trading_date").alias("day")).distinct()
    return days.select(
        "day",
        F.row_number().over(Window.orderBy("day")).cast("bigint").alias("day_idx"),
        (F.row_number().over(Window.orderBy(F.desc("day"))) - 1).cast("bigint").alias("days_after"),
    )


def trading_gaps(panel: DataFrame) -> DataFrame:
    """Runs of market days without a clean bar inside each ticker's trading span.

    Each present day carries its market-day number and the market days just
    before and after it, so one join with the (calendar-bounded) day index
    and one ordered window per ticker find every gap.
    """
    order = Window.orderBy("day")
    days = market_day_index(panel).select(
        F.col("day").alias("trading_date"),
        "day_idx",
        F.lead("day").over(order).alias("next_day"),
        F.lag("day").over(order).alias("prev_day"),
    )
    present = panel.select("ticker", "trading_date").join(days, "trading_date")
    w = Window.partitionBy("ticker").orderBy("day_idx")
    steps = present.select(
        "ticker", "day_idx", "prev_day",
        F.lag("day_idx").over(w).alias("prev_idx"),
        F.lag("next_day").over(w).alias("gap_start"),
    )
    return steps.where(F.col("day_idx") - F.col("prev_idx") > 1).select(
        "ticker", "gap_start", F.col("prev_day").alias("gap_end"),
        (F.col("day_idx") - F.col("prev_idx") - 1).cast("bigint").alias("missing_days"),
    )


def stale_tickers(panel: DataFrame) -> DataFrame:
    """Tickers whose bars stop before the latest market day."""
    days = market_day_index(panel).select(F.col("day").alias("last_date"), "days_after")
    last = panel.groupBy("ticker").agg(F.max("trading_date").alias("last_date"))
    return (
        last.join(days, "last_date")
        .where(F.col("days_after") > 0)
        .select("ticker", "last_date", F.col("days_after").alias("market_days_missing"))
    )
