"""Volume alerts kept right while bars stream in, whatever their order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.alerts import volume_alerts
from barwise.sources.responses import flatten_bar_responses
from barwise.sources.store import ensure_table, month_partition, read_stored, replace_partitions
from barwise.streaming.ingest import PARTITION, WINNER_SCHEMA, upsert_winners

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("base_volume", T.DoubleType()),
        T.StructField("volume_ratio", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField(PARTITION, T.StringType()),
    ]
)


class VolumeAlerts:
    """foreachBatch handler: keep daily winners and the alerts that follow from them.

    A bar affects the alerts of its own day and of later ones.  So the alerts of the
    tickers in a micro-batch are computed again from the first month it touched, which
    also withdraws those that no longer hold.  They depend only on the stored winners:
    a replayed micro-batch or another order of arrival gives the same alerts.

    Each micro-batch reads its tickers' bars since `snapshot_day`.  Start a new
    stream from a newer snapshot to keep that span short.
    """

    def __init__(self, spark: SparkSession, snapshot: DataFrame, snapshot_day: str, state_path: str, alerts_path: str):
        self.spark = spark
        self.snapshot = snapshot
        self.snapshot_day = snapshot_day
        self.state_path = state_path
        self.alerts_path = alerts_path
        ensure_table(spark, state_path, WINNER_SCHEMA, (PARTITION,))
        ensure_table(spark, alerts_path, ALERT_SCHEMA, (PARTITION,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        bars = flatten_bar_responses(batch).where(F.col("date") > F.lit(self.snapshot_day).cast("date")).cache()
        months = upsert_winners(spark, bars, self.state_path)
        if months:
            touched = bars.select("ticker").distinct()
            since = F.col(PARTITION) >= months[0]
            winners = read_stored(spark, self.state_path, WINNER_SCHEMA).join(touched, "ticker", "left_semi")
            fresh = volume_alerts(self.snapshot, winners).withColumn(PARTITION, month_partition()).where(since)
            old = read_stored(spark, self.alerts_path, ALERT_SCHEMA).where(since)
            emptied = [r[0] for r in old.select(PARTITION).distinct().collect()]  # bounded by the calendar
            kept = old.join(touched, "ticker", "left_anti")
            replace_partitions(spark, kept.unionByName(fresh), self.alerts_path, (PARTITION,), touched=emptied)
        bars.unpersist()
