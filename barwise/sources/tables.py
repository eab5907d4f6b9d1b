"""The raw tables a deployment provides and their schemas.

A tables directory holds one Parquet dataset per table, named
``<table>.parquet``: the appended price history, the landed vendor
responses, the hand-kept ticker universe, the company dimension and the
seven-bar rolling snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_HISTORY = "price_history"
BAR_RESPONSES = "bar_responses"
TICKER_UNIVERSE = "ticker_universe"
TICKER_DETAILS = "ticker_details"
ROLLING_HISTORY = "rolling_history"

HISTORY_COLUMNS = ["ticker", "date", "open", "close", "volume", "high", "low", "rn", "upload_d"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("rn", T.LongType()),
        T.StructField("upload_d", T.DateType()),
    ]
)

# Stored history carries its calendar month ('YYYY-MM') as the partition column.
HISTORY_PARTITION = "month"
STORED_HISTORY_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField(HISTORY_PARTITION, T.StringType())])

BAR_COLUMNS = ["ticker", "date", "open", "close", "volume", "high", "low"]

SNAPSHOT_ELEMENT = T.StructType(
    [
        T.StructField("d", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("c_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("price", T.ArrayType(SNAPSHOT_ELEMENT)),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("range_from", T.DateType()),
        T.StructField("range_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from a tables directory."""
    return spark.read.parquet(table_path(tables_dir, name))
