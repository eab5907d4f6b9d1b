"""Streaming intake of landed vendor responses.

Responses are read as a file stream from a landing folder.  Every
micro-batch is merged into stored tables with `foreachBatch`, rewriting only
the month partitions it touches.  Each merge picks winners by content, not by
arrival, so it is idempotent: a micro-batch delivered twice, a restart from
the checkpoint or a different batch size gives the same tables.  No
watermark is set, because late bars are corrections and must not be
dropped.

The state that decides which copy of a bar wins (its fetch time) lives in a
table partitioned by month, not in executor memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions import BAR_VALUE_COLUMNS, bar_preference_key, utc_date
from barwise.operators.history import clean_daily_panel
from barwise.operators.monthly import monthly_bars
from barwise.operators.snapshot import roll_snapshot_through
from barwise.sources.responses import flatten_bar_responses, response_rejects
from barwise.sources.store import ensure_table, month_partition, read_stored, replace_partitions
from barwise.sources.tables import HISTORY_COLUMNS, RESPONSE_SCHEMA, STORED_HISTORY_SCHEMA

log = logging.getLogger(__name__)

PARTITION = "month"

WINNER_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField(PARTITION, T.StringType()),
    ]
)
WINNER_COLUMNS = [f.name for f in WINNER_SCHEMA.fields if f.name != PARTITION]


def response_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a file stream (new files are picked up as they land)."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process all available input, then stop; resumes from `checkpoint` next time."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _months(df: DataFrame) -> list[str]:
    # Distinct calendar months of a micro-batch: bounded by the calendar.
    return sorted(r[0] for r in df.select(month_partition().alias("m")).distinct().collect() if r[0] is not None)


def latest_copies(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the latest fetch, then the preferred copy."""
    values = ("fetched_at", *BAR_VALUE_COLUMNS)  # in the order of the preference, so that the two compress as one
    payload = F.struct(*values)
    key = bar_preference_key(leading=[F.col("fetched_at")])
    return bars.groupBy("ticker", "date").agg(F.max_by(payload, key).alias("w")).select("ticker", "date", "w.*").select(*WINNER_COLUMNS)


def upsert_winners(spark: SparkSession, bars: DataFrame, state_path: str) -> list[str]:
    """Merge a micro-batch's bars into the winner table; returns the touched months."""
    candidates = latest_copies(bars).cache()
    months = _months(candidates)
    if months:
        old = read_stored(spark, state_path, WINNER_SCHEMA).where(F.col(PARTITION).isin(months)).select(*WINNER_COLUMNS)
        merged = latest_copies(old.unionByName(candidates.select(*WINNER_COLUMNS)))
        replace_partitions(spark, merged.withColumn(PARTITION, month_partition()), state_path, (PARTITION,))
    candidates.unpersist()
    return months


class HistoryIngest:
    """foreachBatch handler that keeps stored history merged with streamed bars.

    Every (ticker, date) that received a streamed bar holds exactly one
    history row: the bar of the latest fetch (ties by the bar preference),
    with rn 1 and upload_d the UTC day of that fetch.  With `monthly_path`,
    monthly bars of the touched (ticker, month) pairs are kept current too.
    """

    def __init__(self, spark: SparkSession, universe: DataFrame, history_path: str, state_path: str,
                 rejects_path: str, monthly_path: str | None = None):
        self.spark = spark
        self.universe = universe.select("ticker")
        self.history_path = history_path
        self.state_path = state_path
        self.rejects_path = rejects_path
        self.monthly_path = monthly_path
        self.history_schema = STORED_HISTORY_SCHEMA
        ensure_table(spark, state_path, WINNER_SCHEMA, (PARTITION,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.cache()
        response_rejects(batch).write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}")
        bars = flatten_bar_responses(batch).join(self.universe, "ticker", "left_semi")
        touched_pairs = bars.select("ticker", month_partition().alias(PARTITION)).distinct()
        months = upsert_winners(spark, bars, self.state_path)
        if months:
            winners = read_stored(spark, self.state_path, WINNER_SCHEMA).where(F.col(PARTITION).isin(months))
            as_history = winners.select(
                "ticker", "date", "open", "close", "volume", "high", "low",
                F.lit(1).cast("bigint").alias("rn"), utc_date("fetched_at").alias("upload_d"),
            )
            stored = read_stored(spark, self.history_path, self.history_schema).where(F.col(PARTITION).isin(months))
            kept = stored.select(*HISTORY_COLUMNS).join(as_history.select("ticker", "date"), ["ticker", "date"], "left_anti")
            new_content = kept.unionByName(as_history).withColumn(PARTITION, month_partition())
            replace_partitions(spark, new_content, self.history_path, (PARTITION,))
            if self.monthly_path:
                self._refresh_monthly(touched_pairs, months)
        batch.unpersist()
        log.info("micro-batch %d merged into %d months", batch_id, len(months))

    def _refresh_monthly(self, touched_pairs: DataFrame, months: list[str]) -> None:
        spark = self.spark
        history = read_stored(spark, self.history_path, self.history_schema).where(F.col(PARTITION).isin(months))
        fresh = (
            monthly_bars(clean_daily_panel(history.select(*HISTORY_COLUMNS)))
            .withColumn(PARTITION, F.date_format("month_date", "yyyy-MM"))
            .join(touched_pairs, ["ticker", PARTITION], "left_semi")
        )
        schema = T.StructType(fresh.schema.fields)
        ensure_table(spark, self.monthly_path, schema, (PARTITION,))
        old = read_stored(spark, self.monthly_path, schema).where(F.col(PARTITION).isin(months))
        keep_old = old.join(touched_pairs, ["ticker", PARTITION], "left_anti")
        replace_partitions(spark, keep_old.unionByName(fresh), self.monthly_path, (PARTITION,), touched=months)


AUDIT_FACT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(PARTITION, T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def duplicate_delivery_audit(facts: DataFrame) -> DataFrame:
    """Keys that received more than one bar, and whether the copies agree."""
    return (
        facts.groupBy("ticker", "date")
        .agg(
            F.count("*").alias("bars"),
            F.count_distinct("response_id").alias("responses"),
            F.count_distinct("close").alias("closes"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .where(F.col("bars") > 1)
    )


class DuplicateAudit:
    """foreachBatch handler: record each delivered bar, refresh the audit of touched months.

    Bars are kept per (month, micro-batch) partition, so a replayed batch
    overwrites its own partition instead of adding copies.
    """

    def __init__(self, spark: SparkSession, facts_path: str, audit_path: str):
        self.spark = spark
        self.facts_path = facts_path
        self.audit_path = audit_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        facts = flatten_bar_responses(batch).select(
            "ticker", "date", "response_id", "close", "fetched_at",
            month_partition().alias(PARTITION), F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).cache()
        months = _months(facts)
        if months:
            (
                facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION, "batch_id").parquet(self.facts_path)
            )
            recorded = read_stored(spark, self.facts_path, AUDIT_FACT_SCHEMA).where(F.col(PARTITION).isin(months))
            audit = duplicate_delivery_audit(recorded).withColumn(PARTITION, month_partition())
            replace_partitions(spark, audit, self.audit_path, (PARTITION,))
        facts.unpersist()


def latest_bar_per_ticker(bars: DataFrame) -> DataFrame:
    """Streaming aggregate: each ticker's newest bar date and that day's latest copy.

    Kept by Spark's state store, one row per ticker.
    """
    payload = F.struct("date", "close", "volume", "fetched_at")
    key = bar_preference_key(leading=[F.col("date"), F.col("fetched_at"), F.col("response_id")])
    return bars.groupBy("ticker").agg(F.max_by(payload, key).alias("b")).select(
        "ticker", F.col("b.date").alias("last_date"), F.col("b.close").alias("close"),
        F.col("b.volume").alias("volume"), F.col("b.fetched_at").alias("fetched_at"),
    )


class SnapshotRoller:
    """foreachBatch handler: keep daily winners and the rolled seven-bar snapshot current.

    New tickers are taken from `start`.  `first` is the earliest day that any
    known ticker still lacks (default `start`).
    """

    def __init__(self, spark: SparkSession, previous: DataFrame, state_path: str, snapshot_path: str, start, end, first=None):
        self.spark = spark
        self.previous = previous
        self.state_path = state_path
        self.snapshot_path = snapshot_path
        self.start = start
        self.first = first or start
        self.end = end
        ensure_table(spark, state_path, WINNER_SCHEMA, (PARTITION,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        bars = flatten_bar_responses(batch).where(
            (F.col("date") >= F.lit(str(self.first)).cast("date")) & (F.col("date") <= F.lit(str(self.end)).cast("date"))
        )
        upsert_winners(spark, bars, self.state_path)
        winners = read_stored(spark, self.state_path, WINNER_SCHEMA).select(*WINNER_COLUMNS)
        rolled = roll_snapshot_through(self.previous, winners, self.start, self.end)
        rolled.write.mode("overwrite").parquet(self.snapshot_path)

