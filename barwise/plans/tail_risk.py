"""Keep the monthly return summaries of all sectors current with history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import tail_risk as tr
from barwise.operators.history import clean_daily_panel
from barwise.operators.volatility import daily_returns
from barwise.sources.store import ensure_table, fresh_dir, read_stored, remove_own_dir, replace_partitions, write_table

log = logging.getLogger(__name__)

PARTITION = "month"


def renew_summaries(spark: SparkSession, history: DataFrame, dim: DataFrame, out_dir: str) -> tuple[DataFrame, list]:
    """Bring the summaries stored under `out_dir` up to date; returns them and the months that were renewed.

    The states of all months are stored after the summaries, so a run that was
    stopped between the two renews the same months again.
    """
    summaries_path, states_path, work_dir = f"{out_dir}/return_summaries", f"{out_dir}/month_states", fresh_dir(spark, "month-states")
    states = tr.month_states(history, dim)
    schema = tr.return_summaries(daily_returns(clean_daily_panel(history)), dim).withColumn(PARTITION, F.lit("")).schema
    ensure_table(spark, states_path, states.schema)
    ensure_table(spark, summaries_path, schema, (PARTITION,))
    try:
        write_table(states, work_dir)
        current = read_stored(spark, work_dir, states.schema)
        months, before = tr.months_to_renew(read_stored(spark, states_path, states.schema), current)
        if months:
            needed = F.trunc("date", "month").isin(sorted({*months, *before}))
            returns = daily_returns(clean_daily_panel(history.where(needed))).where(F.col("month_date").isin(months))
            fresh = tr.return_summaries(returns, dim).withColumn(PARTITION, F.date_format("month_date", "yyyy-MM"))
            replace_partitions(spark, fresh, summaries_path, (PARTITION,), touched=[f"{m:%Y-%m}" for m in months])
            write_table(current, states_path)
        log.info("renewed the summaries of %d months", len(months))
    finally:
        remove_own_dir(spark, work_dir)
    return read_stored(spark, summaries_path, schema).drop(PARTITION), months
