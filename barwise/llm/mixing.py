"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position between 0 and 2^30.  A source
that should give a share of its words gives the documents below a position
threshold, so no sort and no random state is needed and reruns agree.  The
threshold is found from histograms: words are summed by source and 1024 ranges
of positions, the range in which the budget runs out is split again, and so on.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.blocks import stored

STEP_BITS = 10
LEVELS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def position(*keys: str) -> Column:
    """A document's fixed position; rows equal in all keys share it."""
    return F.pmod(F.xxhash64(F.lit("mix"), *[F.col(k) for k in keys]), F.lit(1 << STEP_BITS * LEVELS))


def cycled_weights(sources: DataFrame, source: str = "source", weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give weights to sources in turn, in code point order, the null source last."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1  # one row per source
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add `target`: the words each source should give.

    The budget is `share` of all words, dealt by weight.  No source gives more
    than `most` times its own words; what it can't give goes to the others by
    weight, until none is above.  `sources` has one row per source with
    `source_size` and `weight`, and should be a stored table.
    """
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while total:
        is_full = cap <= level * F.col("weight")
        state = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, cap)).alias("given"), F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if state["full"] == full or not state["weight"]:
            break
        full, level = state["full"], (share * total - (state["given"] or 0.0)) / state["weight"]
    return sources.withColumn("target", F.least(cap.cast("double"), level * F.col("weight")))


def thresholds(rows: DataFrame, sources: DataFrame, source: str = "source") -> DataFrame:
    """Add to each source its whole `rounds` through all documents and the position `below` which one more is taken.

    `rows` has source, `size` and `position` of every document.  Each level
    sums words by source and range of positions and keeps the range in which
    the budget ends; only that range is read at the next level.
    """
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    found = sources.withColumn("rounds", whole).withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    running = Window.partitionBy("__s").orderBy("__bucket")  # at most 1024 rows a source
    for level in range(LEVELS):
        width = 1 << STEP_BITS * (LEVELS - 1 - level)
        open_range = found.filter(F.col("left") > 0).select(F.col(source).alias("__s"), F.col("left").alias("__left"), F.col("below").alias("__from"))
        inside = F.col("position").between(F.col("__from"), F.col("__from") + width * (1 << STEP_BITS) - 1)
        counted = (
            rows.join(open_range, F.col(source).eqNullSafe(F.col("__s")) & inside)
            .groupBy("__s", "__left", "__from", F.floor((F.col("position") - F.col("__from")) / width).alias("__bucket"))
            .agg(F.sum("size").alias("__words"))
            .withColumn("__sum", F.sum("__words").over(running))
        )
        last = level == LEVELS - 1  # the final range goes in whole if that is nearer to the target
        taken = (F.col("__sum") - F.col("__words") / 2 <= F.col("__left")) if last else (F.col("__sum") <= F.col("__left"))
        edge = counted.groupBy("__s").agg(
            F.coalesce(F.min(F.when(~taken, F.col("__bucket"))), F.lit(1 << STEP_BITS)).alias("__edge"),
            F.coalesce(F.sum(F.when(taken, F.col("__words"))), F.lit(0)).alias("__used"),
        )
        found = stored(
            found.join(edge, F.col(source).eqNullSafe(F.col("__s")), "left")
            .withColumn("below", F.col("below") + F.coalesce(F.col("__edge"), F.lit(0)) * width)
            .withColumn("left", F.col("left") - F.coalesce(F.col("__used"), F.lit(0)))
            .drop("__s", "__edge", "__used"),
            "mix-thresholds",
        )
    return found


def choose(rows: DataFrame, found: DataFrame, source: str = "source") -> DataFrame:
    """Add `copies`, `source_size` and `target` to rows that have a `position`."""
    plan = found.select(F.col(source).alias("__s"), "source_size", "target", F.col("rounds").alias("__rounds"), F.col("below").alias("__below"))
    joined = rows.drop("source_size", "target", "copies").join(plan, F.col(source).eqNullSafe(F.col("__s")), "left")
    return joined.withColumn("copies", F.col("__rounds") + (F.col("position") < F.col("__below")).cast("long")).drop("__s", "__rounds", "__below")


def plan_mix(rows: DataFrame, source: str = "source", share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Targets and thresholds per source, for documents with `size` and `position` (a stored table)."""
    sources = rows.groupBy(source).agg(F.sum("size").alias("source_size"))
    return thresholds(rows, share_budget(stored(cycled_weights(sources, source, weights), "mix-sources"), share), source)
