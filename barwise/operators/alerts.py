"""Alerts for stocks that trade far more than on their last trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.operators.snapshot import KEEP
from barwise.operators.volume import SPIKE_BANDS

EXTREME, MAJOR = SPIKE_BANDS[:2]


def volume_alerts(snapshot: DataFrame, bars: DataFrame, lookback: int = KEEP) -> DataFrame:
    """Bars with at least twice the mean volume of the ticker's up to `lookback` bars before.

    Earlier bars come from `bars`, one per ticker and date, and from the elements
    of the seven-bar snapshot; on a date in both, the bar counts.  A bar without
    volume keeps its place among the earlier ones but is left out of their mean.
    """
    stored = snapshot.select("ticker", F.inline("price")).select("ticker", F.col("d").alias("date"), F.col("volume").cast("double"))
    streamed = bars.select("ticker", "date", "volume", F.lit(True).alias("is_new"))
    one_a_day = (
        stored.where(F.col("date").isNotNull()).withColumn("is_new", F.lit(False)).unionByName(streamed)
        .groupBy("ticker", "date")
        .agg(F.max(F.struct("is_new", "volume")).alias("bar"))
        .select("ticker", "date", "bar.*")
    )
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(-lookback, -1)
    base = F.avg(F.nullif(F.col("volume"), F.lit(0.0))).over(before)
    ratio = F.try_divide("volume", "base_volume")
    return (
        one_a_day.withColumn("base_volume", base)
        .withColumn("volume_ratio", ratio)
        .where(F.col("is_new") & (F.col("volume_ratio") >= MAJOR[0]))
        .withColumn("alert", F.when(F.col("volume_ratio") >= EXTREME[0], EXTREME[1]).otherwise(MAJOR[1]))
        .drop("is_new")
    )
