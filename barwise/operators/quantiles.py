"""Exact, linearly interpolated percentiles without gathering a group in one task.

Spark's exact `percentile` merges every distinct value of a group in one
task.  Here the values are range-partitioned by (group, value), so a large
group is spread over many tasks; each task ranks its slice, per-slice counts
give each slice's offset within its group, and only the rows at the ranks a
percentile needs are kept.  Every step is a distributed DataFrame operation
whose per-task size is bounded by the range partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.sources.store import fresh_dir


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `on` where NULL keys match NULL keys; keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Per group of `keys`: the continuous percentile of `value` for each probability.

    Matches `percentile` (and SQL `percentile_cont`): with the group's n
    non-NULL values sorted, position p * (n - 1) is interpolated between its
    neighbours.  Groups without a non-NULL value are absent.  Output columns:
    the keys, then one column per name.

    Runs one Spark job eagerly: the ranked slices are written to the shared
    checkpoint folder, and the returned plan reads them.
    """
    keys = list(keys)
    spark = df.sparkSession
    values = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = values.repartitionByRange(n_parts, *keys, "v").withColumn("slice", F.spark_partition_id())
    ranked_slices = spread.withColumn(
        "local_rank", F.row_number().over(Window.partitionBy("slice", *keys).orderBy("v")) - 1
    )
    # The slices are written once, so every later step sees the same slicing.
    path = fresh_dir(spark, "percentile-slices")
    ranked_slices.write.parquet(path)
    local = spark.read.schema(ranked_slices.schema).parquet(path)
    sizes = local.groupBy(*keys, "slice").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "slice",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("n"),
    )
    ranked = join_null_safe(local, offsets, [*keys, "slice"]).select(*keys, "v", "n", (F.col("offset") + F.col("local_rank")).alias("rank"))
    wanted = offsets.select(*keys, "n").distinct().select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("q"),
                        F.floor(F.lit(p) * (F.col("n") - 1)).alias("lo"),
                        F.ceil(F.lit(p) * (F.col("n") - 1)).alias("hi"),
                        (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias("frac"),
                    )
                    for i, p in enumerate(probabilities)
                ]
            )
        ).alias("w"),
    ).select(*keys, "w.*")
    ends = wanted.select(*keys, "q", "frac", F.col("lo").alias("rank"), F.lit(True).alias("is_lo")).unionByName(
        wanted.select(*keys, "q", "frac", F.col("hi").alias("rank"), F.lit(False).alias("is_lo"))
    )
    picked = join_null_safe(ends, ranked.select(*keys, "rank", "v"), [*keys, "rank"])
    per_q = picked.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("is_lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(~F.col("is_lo"), F.col("v"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    ).withColumn("value", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    return per_q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == i, F.col("value"))).alias(name) for i, name in enumerate(names)]
    )


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per distinct `value` in each group of `keys`: rows `below` it, rows `equal` to it, and the group's `total`.

    Equal values are counted first.  The counts are range-partitioned by
    (group, value) and summed within each slice; the totals of earlier slices
    complete them.  No task holds a whole group.  NULL is the smallest value.
    Runs one Spark job eagerly, which writes the slices so that they are fixed.
    """
    keys = list(keys)
    spark = df.sparkSession
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("equal"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = counts.repartitionByRange(n_parts, *keys, value).withColumn("slice", F.spark_partition_id())
    before = Window.partitionBy("slice", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    slices = spread.withColumn("before", F.coalesce(F.sum("equal").over(before), F.lit(0)))
    path = fresh_dir(spark, "rank-slices")
    slices.write.parquet(path)
    local = spark.read.schema(slices.schema).parquet(path)
    sizes = local.groupBy(*keys, "slice").agg(F.sum("equal").alias("size"))
    others = sizes.select(*keys, F.col("slice").alias("other"), F.col("size").alias("other_size"))
    offsets = join_null_safe(sizes, others, keys).groupBy(*keys, "slice").agg(
        F.sum(F.when(F.col("other") < F.col("slice"), F.col("other_size")).otherwise(0)).alias("offset"),
        F.sum("other_size").alias("total"),
    )
    placed = join_null_safe(local, offsets, [*keys, "slice"])
    return placed.select(*keys, value, (F.col("offset") + F.col("before")).alias("below"), "equal", "total")
