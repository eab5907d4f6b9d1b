"""Data-test and validation jobs over a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import history as hi
from barwise.operators import monitoring as mon
from barwise.operators import quality as q
from barwise.operators import snapshot as sn
from barwise.operators.clean import clean_prices
from barwise.plans.common import Tables

# The sector names the company dimension may hold.
SECTORS = (
    "Information Technology", "Health Care", "Financials", "Industrials", "Consumer Discretionary",
    "Energy", "Materials", "Consumer Staples", "Communication Services", "Utilities", "Real Estate",
)
CLOSE_BOUNDS = (0.0, 1_000_000.0)


def duplicate_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique test of clean_prices.row_id over history as stored (not compacted)."""
    return q.check_unique(clean_prices(Tables(spark, tables_dir).history), "row_id")


def rows_without_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null test of price_history.ticker."""
    return q.check_not_null(Tables(spark, tables_dir).history, "ticker")


def unknown_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted-values test of ticker_details.sector."""
    return q.check_accepted_values(Tables(spark, tables_dir).details, "sector", SECTORS)


def closes_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range test of price_history.close within [0, 1,000,000]."""
    return q.check_between(Tables(spark, tables_dir).history, "close", *CLOSE_BOUNDS)


def clean_prices_date_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type test of clean_prices: trading_date and upload_date are DATE."""
    df = clean_prices(Tables(spark, tables_dir).history)
    return q.check_column_type(spark, df, {"trading_date": "DATE", "upload_date": "DATE"})


def duplicate_audit_assertion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-true assertion over the duplicate audit's `passed` column."""
    return q.check_all_true(hi.audit_duplicates(Tables(spark, tables_dir).history).select("passed"))


def ohlc_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.ohlc_violations(Tables(spark, tables_dir).history)


def universe_symbol_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.universe_symbol_anomalies(Tables(spark, tables_dir).universe)


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return hi.universe_coverage(tb.universe, tb.history, tb.details)


def snapshot_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.snapshot_violations(Tables(spark, tables_dir).snapshot)


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.trading_gaps(Tables(spark, tables_dir).panel())


def stale_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.stale_tickers(Tables(spark, tables_dir).panel())


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return mon.data_freshness(tb.history, tb.responses, tb.snapshot)


def response_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.response_fetch_summary(Tables(spark, tables_dir).responses)


def approx_active_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.approx_active_tickers(Tables(spark, tables_dir).panel())
