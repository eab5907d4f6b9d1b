"""Loading jobs over a tables directory: responses, batches, history upkeep, copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import history as hi
from barwise.operators import monitoring as mon
from barwise.operators import snapshot as sn
from barwise.operators.quality import MODEL_RULES, Rule
from barwise.plans import load as ld
from barwise.plans.common import Tables, output_dir, publish_table
from barwise.sources import responses as rs
from barwise.sources.store import for_partitioned_write, has_data_files, read_stored, store_rows
from barwise.sources.tables import HISTORY_COLUMNS, SNAPSHOT_SCHEMA

# Defaults of the landed-response window and the daily schedule.
RESPONSE_WINDOW = ("2025-01-27", "2025-02-26")
BACKFILL_RANGE = ("2020-01-01", "2025-02-26")
BACKFILL_LOAD_DATE = "2025-02-26"
DAILY_RUN_DATE = "2025-02-18"
SNAPSHOT_DAY = "2025-01-31"
CATCH_UP_RUN_DATE = "2025-02-26"


def flatten_bar_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.flatten_bar_responses(Tables(spark, tables_dir).responses)


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.response_rejects(Tables(spark, tables_dir).responses)


def skipped_bar_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.skipped_bar_elements(Tables(spark, tables_dir).responses)


def read_bars(spark: SparkSession, tables_dir: str, start: str = RESPONSE_WINDOW[0], end: str = RESPONSE_WINDOW[1]) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return rs.read_bars(tb.responses, tb.universe, start, end)


def tag_duplicates(spark: SparkSession, tables_dir: str, load_date: str = BACKFILL_LOAD_DATE) -> DataFrame:
    return hi.tag_duplicates(read_bars(spark, tables_dir), load_date)


def audit_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate audit of stored history; the counts are logged, a failure does not raise."""
    audit = hi.audit_duplicates(Tables(spark, tables_dir).history)
    hi.log_audit(audit)
    return audit


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.duplicate_conflicts(Tables(spark, tables_dir).history)


def load_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.load_batch_summary(Tables(spark, tables_dir).history)


def catch_up_fetch_plan(spark: SparkSession, tables_dir: str, run_date: str = CATCH_UP_RUN_DATE) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return hi.catch_up_fetch_plan(tb.universe, tb.history, run_date)


def reconcile_responses_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return mon.reconcile_responses_with_history(rs.flatten_bar_responses(tb.responses), hi.compact_history(tb.history))


def _stored_history(spark: SparkSession, tb: Tables, out: str) -> str:
    """The stored history under `out`; created from the raw table only if there is none yet."""
    path = f"{out}/history"
    if not has_data_files(spark, path):
        ld.create_history(spark, tb.history, path)
    return path


def _history_to_load(spark: SparkSession, tb: Tables, out: str) -> tuple[str, DataFrame | None]:
    """Where history is stored under `out` and, if there is none yet, the raw table its first load starts from."""
    path = f"{out}/history"
    return path, None if has_data_files(spark, path) else tb.history


def purge_duplicates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store history, then delete rows with rn > 1 by rewriting only the months that lose rows."""
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "purge")
    path = _stored_history(spark, tb, out)
    ld.purge_history(spark, path)
    return ld.read_history(spark, path)


def compact_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store history, then rewrite it with one row per key; NULL tickers go to quarantine."""
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "compact")
    path = _stored_history(spark, tb, out)
    ld.compact_stored_history(spark, path, f"{out}/quarantine_null_ticker")
    return ld.read_history(spark, path)


def daily_incremental_load(spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """The daily load into the history stored under `out_dir`; returns history after the load.

    Called day after day with the same `out_dir`, it continues one table.
    """
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "daily-load")
    path, first = _history_to_load(spark, tb, out)
    ld.incremental_load(spark, path, tb.responses, tb.universe, run_date, out, first)
    return ld.read_history(spark, path)


def successive_daily_loads(
    spark: SparkSession,
    tables_dir: str,
    first_day: str | None = RESPONSE_WINDOW[0],
    last_day: str = RESPONSE_WINDOW[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Catch up on the daily loads of a range of days; returns history after the last.

    The history stored under `out_dir` is continued.  The last day loaded is kept
    there too: with `first_day` None, the range starts after it.
    """
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "successive-loads")
    path, mark = _stored_history(spark, tb, out), f"{out}/last_day"
    if first_day is None:
        done = spark.read.parquet(mark).first()[0] if has_data_files(spark, mark) else None
        first_day = str(done + dt.timedelta(days=1)) if done else RESPONSE_WINDOW[0]
    if first_day <= last_day:
        ld.successive_loads(spark, path, tb.responses, tb.universe, first_day, last_day, out)
        spark.createDataFrame([(dt.date.fromisoformat(last_day),)], "last_day date").write.mode("overwrite").parquet(mark)
    return ld.read_history(spark, path)


def range_backfill_load(
    spark: SparkSession,
    tables_dir: str,
    start: str = BACKFILL_RANGE[0],
    end: str = BACKFILL_RANGE[1],
    load_date: str = BACKFILL_LOAD_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill [start, end] into the history stored under `out_dir`; returns history after the load."""
    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "backfill")
    path, first = _history_to_load(spark, tb, out)
    ld.backfill(spark, path, tb.responses, tb.universe, start, end, load_date, out, first)
    return ld.read_history(spark, path)


def replicate_table(spark: SparkSession, source: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Copy a whole table to a second store, overwriting the earlier copy.

    The columns and types are taken from the source at run time.  Returns the
    copy read back.
    """
    source.write.mode("overwrite").format(fmt).save(target)
    return spark.read.format(fmt).schema(source.schema).load(target)


def history_replication(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the history table to a second store (ORC files here) and read the copy back."""
    out = output_dir(spark, out_dir, "replica")
    return replicate_table(spark, Tables(spark, tables_dir).history, f"{out}/price_history", fmt="orc")


def backfill_then_replicate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill with the defaults, then replicate the resulting history table."""
    out = output_dir(spark, out_dir, "backfill-replica")
    history = range_backfill_load(spark, tables_dir, out_dir=f"{out}/load")
    return replicate_table(spark, history.select(*HISTORY_COLUMNS), f"{out}/replica/price_history", fmt="orc")


def publish_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the volatility profile mart at a target location and read it back."""
    from barwise.plans.analytics import build_stock_volatility_profile

    out = output_dir(spark, out_dir, "publish")
    return publish_table(build_stock_volatility_profile(spark, tables_dir), f"{out}/stock_volatility_profile")


def rolling_price_snapshot(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY, out_dir: str | None = None) -> DataFrame:
    """Roll the seven-bar snapshot forward by one day; returns every row of the new snapshot.

    Rows are stored by c_date.  A ticker without a bar moves one day on from its
    own c_date, so the snapshot may hold several days.
    """
    tb = Tables(spark, tables_dir)
    bars = sn.bars_of_day(rs.flatten_bar_responses(tb.responses), day)
    path = f"{output_dir(spark, out_dir, 'snapshot')}/rolling_history/{dt.date.fromisoformat(day)}"
    sn.roll_snapshot(tb.snapshot, bars, day).write.mode("overwrite").partitionBy("c_date").parquet(path)
    return read_stored(spark, path, SNAPSHOT_SCHEMA).select("ticker", "c_date", "start_date", "price")


def snapshot_history(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = SNAPSHOT_DAY,
    last_day: str = RESPONSE_WINDOW[1],
    out_dir: str | None = None,
) -> DataFrame:
    """The seven-bar snapshot of every day of a range, stored by `run_day` beside earlier days.

    Starts from the latest snapshot stored under `out_dir` before `first_day`, or
    else from the raw snapshot table.
    """
    tb = Tables(spark, tables_dir)
    path = f"{output_dir(spark, out_dir, 'snapshots')}/snapshot_history"
    schema = T.StructType([T.StructField("run_day", T.DateType()), *SNAPSHOT_SCHEMA.fields])
    first = F.lit(first_day).cast("date")
    previous = tb.snapshot
    if has_data_files(spark, path):
        earlier = read_stored(spark, path, schema).where(F.col("run_day") < first)
        latest = earlier.agg(F.max("run_day")).first()[0]
        if latest is not None:
            previous = store_rows(earlier.where(F.col("run_day") == F.lit(latest)).select(*SNAPSHOT_SCHEMA.names), "last-snapshot")
    bars = rs.flatten_bar_responses(tb.responses).where(F.col("date").between(first, F.lit(last_day).cast("date")))
    days = sn.daily_snapshots(previous, sn.preferred_bars(bars), first_day, last_day)
    for_partitioned_write(days, ("run_day",)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(path)
    return read_stored(spark, path, schema).where(F.col("run_day").between(first, F.lit(last_day).cast("date")))


def split_adjusted_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """History with one row per key on today's share basis, written as a table of its own."""
    from barwise.operators.splits import adjust_for_splits
    from barwise.plans.analytics import split_detection

    adjusted = adjust_for_splits(hi.compact_history(Tables(spark, tables_dir).history), split_detection(spark, tables_dir))
    return publish_table(adjusted, f"{output_dir(spark, out_dir, 'adjusted')}/split_adjusted_history")


def model_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and test the sixteen models from history and the company dimension."""
    from barwise.plans.build import build_models

    tb = Tables(spark, tables_dir)
    summary, _ = build_models(spark, tb.history, tb.details, output_dir(spark, out_dir, "models"))
    return summary.select("model", "rows_written")


# Added by default to the declared data tests; a ticker's first month has no earlier volume, so it fails.
ADDED_RULE = ("volume_spikes", Rule("not_null", "volume_ratio_to_6m_avg"))


def model_build_held_back(
    spark: SparkSession, tables_dir: str, added_rule: tuple[str, Rule] = ADDED_RULE, out_dir: str | None = None
) -> DataFrame:
    """The full rebuild with one more data test: models that fail, and all built on them, are held back.

    A held-back model is built and counted, but its published table stays as it was.
    """
    from barwise.plans.build import build_models

    tb = Tables(spark, tables_dir)
    model, rule = added_rule
    rules = MODEL_RULES | {model: [*MODEL_RULES.get(model, []), rule]}
    summary, _ = build_models(spark, tb.history, tb.details, output_dir(spark, out_dir, "models"), rules)
    return summary


def incremental_model_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill history with the defaults, then update the published tables only where that changed them.

    Tables not yet published under `out_dir` are first built from history as it was.
    """
    from barwise.plans.build import build_models
    from barwise.plans.refresh import refresh_models

    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "refresh")
    (path, first), models = _history_to_load(spark, tb, out), f"{out}/models"
    if not has_data_files(spark, f"{models}/quality_report"):
        build_models(spark, ld.read_history(spark, path) if first is None else first, tb.details, models, rules={})
    loaded = ld.backfill(spark, path, tb.responses, tb.universe, *BACKFILL_RANGE, BACKFILL_LOAD_DATE, out, first)
    return refresh_models(spark, path, tb.details, models, loaded["months_rewritten"])


def daily_run(spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """The whole daily job: load the day's responses, then rebuild and test the models.

    Models are built only after the load has finished, over the loaded history.
    """
    from barwise.plans.build import build_models

    tb = Tables(spark, tables_dir)
    out = output_dir(spark, out_dir, "daily-run")
    path, first = _history_to_load(spark, tb, out)
    ld.incremental_load(spark, path, tb.responses, tb.universe, run_date, out, first)
    summary, _ = build_models(spark, ld.read_history(spark, path), tb.details, f"{out}/models")
    return summary.select("model", "rows_written")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared data tests of the models, with the models they hold back."""
    from barwise.plans.build import quality_report as report

    tb = Tables(spark, tables_dir)
    return report(spark, tb.history, tb.details)
