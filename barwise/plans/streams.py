"""Streaming jobs over a tables directory; the landed responses are the stream.

Each job runs the stream over all available input and stops (the schedule
with catch-up becomes `trigger(availableNow=True)`), keeping its checkpoint
under `out_dir` so that a later run resumes where this one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.history import purge_duplicates
from barwise.plans import load as ld
from barwise.plans.common import Tables, output_dir
from barwise.sources.responses import flatten_bar_responses
from barwise.sources.store import has_data_files, is_folder, read_stored
from barwise.sources.tables import BAR_RESPONSES, SNAPSHOT_SCHEMA
from barwise.streaming import ingest as si
from barwise.streaming.alerts import ALERT_SCHEMA, VolumeAlerts

STREAM_END = "2025-02-26"
SNAPSHOT_DAY = "2025-01-30"

FILES_PER_BATCH = 100


def _responses(spark: SparkSession, tables_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The landed responses as a stream, whether the table is one file or a folder of part files."""
    table = f"{BAR_RESPONSES}.parquet"
    if is_folder(spark, f"{tables_dir}/{table}"):
        return si.response_stream(spark, f"{tables_dir}/{table}", "*", max_files)
    return si.response_stream(spark, tables_dir, table, max_files)


def _start_history(spark: SparkSession, tb: Tables, out: str) -> str:
    path = f"{out}/history"
    if not has_data_files(spark, path):
        ld.create_history(spark, purge_duplicates(tb.history), path)
    return path


def _ingest(spark: SparkSession, tables_dir: str, out: str, with_monthly: bool) -> si.HistoryIngest:
    tb = Tables(spark, tables_dir)
    handler = si.HistoryIngest(
        spark, tb.universe, _start_history(spark, tb, out), f"{out}/winners", f"{out}/rejects",
        monthly_path=f"{out}/monthly_bars" if with_monthly else None,
    )
    si.run_available(_responses(spark, tables_dir).writeStream.foreachBatch(handler), f"{out}/checkpoint")
    return handler


def streaming_bar_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into history; returns history after the stream."""
    out = output_dir(spark, out_dir, "stream-ingest")
    handler = _ingest(spark, tables_dir, out, with_monthly=False)
    return ld.read_history(spark, handler.history_path)


def streaming_monthly_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly bars kept current as bars stream in, for the months the stream touched."""
    out = output_dir(spark, out_dir, "stream-monthly")
    handler = _ingest(spark, tables_dir, out, with_monthly=True)
    from barwise.operators.monthly import MONTHLY_BAR_COLUMNS, monthly_bars

    if not has_data_files(spark, handler.monthly_path):
        return monthly_bars(Tables(spark, tables_dir).panel()).limit(0)
    return spark.read.parquet(handler.monthly_path).select(*MONTHLY_BAR_COLUMNS)


def streaming_duplicate_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars delivered more than once in the response stream, and whether copies agree."""
    out = output_dir(spark, out_dir, "stream-audit")
    handler = si.DuplicateAudit(spark, f"{out}/delivered_bars", f"{out}/audit")
    si.run_available(_responses(spark, tables_dir).writeStream.foreachBatch(handler), f"{out}/checkpoint")
    schema = "ticker string, date date, bars bigint, responses bigint, closes bigint, first_fetch timestamp, last_fetch timestamp, month string"
    if not has_data_files(spark, handler.audit_path):
        return spark.createDataFrame([], schema).drop(si.PARTITION)
    return spark.read.schema(schema).parquet(handler.audit_path).drop(si.PARTITION)


def streaming_latest_close(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each requested ticker's latest bar, kept by a stateful streaming aggregate."""
    out = output_dir(spark, out_dir, "stream-latest")
    target = f"{out}/latest_close"
    latest = si.latest_bar_per_ticker(flatten_bar_responses(_responses(spark, tables_dir)))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    si.run_available(latest.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    schema = "ticker string, last_date date, close double, volume double, fetched_at timestamp"
    if not has_data_files(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target)


def streaming_rolling_snapshot(spark: SparkSession, tables_dir: str, end: str = STREAM_END, out_dir: str | None = None) -> DataFrame:
    """The seven-bar snapshot rolled forward through `end` from the response stream.

    Without an earlier snapshot, every ticker starts with its first bar.
    """
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "stream-snapshot")
    previous = tb.snapshot
    first, start = previous.agg(F.date_add(F.min("c_date"), 1), F.date_add(F.max("c_date"), 1)).first()
    if start is None:
        first = start = dt.date.min
    handler = si.SnapshotRoller(spark, previous, f"{out}/winners", f"{out}/rolling_history", start, end, first)
    si.run_available(_responses(spark, tables_dir).writeStream.foreachBatch(handler), f"{out}/checkpoint")
    if not has_data_files(spark, handler.snapshot_path):
        return previous
    return read_stored(spark, handler.snapshot_path, SNAPSHOT_SCHEMA)


def streaming_volume_alerts(
    spark: SparkSession, tables_dir: str, snapshot_day: str = SNAPSHOT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Streamed bars with at least twice the mean volume of the ticker's seven bars before."""
    out = output_dir(spark, out_dir, "stream-alerts")
    handler = VolumeAlerts(spark, Tables(spark, tables_dir).snapshot, snapshot_day, f"{out}/winners", f"{out}/alerts")
    si.run_available(_responses(spark, tables_dir).writeStream.foreachBatch(handler), f"{out}/checkpoint")
    return read_stored(spark, handler.alerts_path, ALERT_SCHEMA).drop(si.PARTITION)
