"""Monthly resampling of the clean daily panel.

The three monthly models (bars, base metrics for volume spikes, returns for
seasonality) share one aggregate per (ticker, calendar month); each is a
projection of it.  The first day's open is taken even when it is NULL, so a
month whose first open is missing has no return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import safe_div, surrogate_key

MIN_DAYS = 15


def monthly_aggregate(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per (ticker, month_date) with at least `min_days` rows: OHLCV and counts."""
    return (
        panel.groupBy("ticker", F.trunc("trading_date", "month").alias("month_date"))
        .agg(
            F.min_by("open_price", "trading_date").alias("month_open"),
            F.max("high_price").alias("month_high"),
            F.min("low_price").alias("month_low"),
            F.max_by("close_price", "trading_date").alias("month_close"),
            F.sum("trading_volume").alias("month_volume"),
            F.avg("trading_volume").alias("avg_reported_volume"),
            F.count("*").alias("trading_days"),
        )
        .where(F.col("trading_days") >= min_days)
    )


def _returns(m: DataFrame) -> DataFrame:
    return m.withColumns(
        {
            "monthly_return": safe_div(F.col("month_close") - F.col("month_open"), F.col("month_open")),
            "monthly_price_range": safe_div(F.col("month_high") - F.col("month_low"), F.col("month_open")),
        }
    )


MONTHLY_BAR_COLUMNS = [
    "monthly_price_id", "ticker", "month_date", "month_open", "month_high", "month_low", "month_close",
    "month_volume", "monthly_return", "monthly_price_range", "trading_days",
]


def monthly_bars(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Monthly open, high, low, close and volume for months with enough bars."""
    m = _returns(monthly_aggregate(panel, min_days))
    return m.withColumn("monthly_price_id", surrogate_key("ticker", "month_date")).select(*MONTHLY_BAR_COLUMNS)


def monthly_base_metrics(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Monthly bars plus the mean of the reported (non-NULL) daily volumes."""
    m = _returns(monthly_aggregate(panel, min_days))
    return m.select(
        surrogate_key("ticker", "month_date").alias("monthly_metric_id"),
        "ticker", "month_date",
        F.col("month_volume").alias("monthly_volume"),
        F.col("avg_reported_volume").alias("avg_daily_volume"),
        "trading_days", "month_open", "month_close", "month_high", "month_low",
        "monthly_return", "monthly_price_range",
    )


def monthly_returns(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Open-to-close monthly return with calendar parts, the seasonality base.

    avg_daily_volume divides by every day of the month, NULL-volume days
    included, unlike `monthly_base_metrics`.
    """
    m = _returns(monthly_aggregate(panel, min_days))
    return m.select(
        surrogate_key("ticker", "month_date").alias("monthly_return_id"),
        "ticker", "month_date",
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month_number"),
        "monthly_return",
        (safe_div(F.col("month_close"), F.col("month_open")) - 1).alias("monthly_return_alt"),
        "month_open", "month_close",
        F.col("month_volume").alias("monthly_volume"),
        safe_div(F.col("month_volume"), F.col("trading_days")).alias("avg_daily_volume"),
        "trading_days",
    )
