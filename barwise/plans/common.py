"""Shared plumbing of the jobs: table readers and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.clean import clean_tickers
from barwise.operators.history import clean_daily_panel
from barwise.sources import tables as t
from barwise.sources.store import fresh_dir


class Tables:
    """Lazy readers for the raw tables of one tables directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, name)

    @property
    def history(self) -> DataFrame:
        return self.read(t.PRICE_HISTORY)

    @property
    def responses(self) -> DataFrame:
        return self.read(t.BAR_RESPONSES)

    @property
    def universe(self) -> DataFrame:
        return self.read(t.TICKER_UNIVERSE)

    @property
    def details(self) -> DataFrame:
        return self.read(t.TICKER_DETAILS)

    @property
    def snapshot(self) -> DataFrame:
        return self.read(t.ROLLING_HISTORY)

    def panel(self) -> DataFrame:
        return clean_daily_panel(self.history)

    def dimension(self) -> DataFrame:
        return clean_tickers(self.details)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a model's result as a Parquet table at `path`, replacing earlier content.

    Returns the table read back, so callers see exactly what was stored.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, label)
