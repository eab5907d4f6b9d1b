"""Staging models: the cleaned bar table and the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import round_half_away, surrogate_key


def clean_prices(history: DataFrame) -> DataFrame:
    """Drop invalid bars, turn zero prices into NULL, add date parts and a key.

    Keeps rows with a ticker, a date and a close above 0 (NULL and NaN closes
    are dropped).  Negative open, high or low and zero volume pass.  Volume is
    rounded half away from zero to a whole number.  Nothing is deduplicated:
    run it over `compact_history` output for unique daily keys.
    """
    close = F.col("close")
    valid = F.col("ticker").isNotNull() & F.col("date").isNotNull() & (close > 0) & ~F.isnan(close)
    zero = F.lit(0.0)
    return history.where(valid).select(
        surrogate_key("ticker", "date").alias("row_id"),
        "ticker",
        F.col("date").alias("trading_date"),
        F.nullif(F.col("open"), zero).alias("open_price"),
        F.nullif(F.col("high"), zero).alias("high_price"),
        F.nullif(F.col("low"), zero).alias("low_price"),
        F.nullif(close, zero).alias("close_price"),
        round_half_away("volume").alias("trading_volume"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "rn",
        F.col("upload_d").alias("upload_date"),
    )


def clean_tickers(details: DataFrame) -> DataFrame:
    """Fill missing company attributes with 'Unknown' and add a ticker key.

    Values are kept exactly as stored otherwise: case, trailing spaces and
    non-ASCII letters are not normalised.
    """
    unknown = F.lit("Unknown")
    return details.select(
        "ticker",
        F.coalesce("company_name", unknown).alias("company_name"),
        F.coalesce("sector", unknown).alias("sector"),
        F.coalesce("industry", unknown).alias("industry"),
        surrogate_key("ticker").alias("ticker_id"),
    )
