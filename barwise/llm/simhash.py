"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Every word shingle of a text is hashed to 64 bits; a bit of the fingerprint is
set if it is set in more than half of these hashes, so texts that share most
shingles differ in few bits.  Documents are linked at `MAX_BITS` or fewer
differing bits, and links form components:

1. Equal fingerprints are one node, so exact copies cost nothing further.
2. Four differing bits lie in at most four of the eight bytes.  Two linked
   nodes therefore have the same value in some choice of four bytes: nodes meet
   by each such value and are then compared bit by bit.
3. A value that more than `CROWD` nodes share would make too many comparisons.
   Such nodes meet halfway instead: two fingerprints are at most four bits apart
   exactly if some fingerprint is at most two bits from both.  All nodes around
   one such midpoint are linked, so each is linked with the smallest of them
   only.  The work grows with the number of nodes, not with its square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import LOWER, SPACE, TextBlock, annotate, find_words, stored
from barwise.llm.components import connected_components

MAX_BITS = 4
SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text needs no more memory than a short one.
BATCH = 1 << 16
CROWD = 64

BYTE_CHOICES = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - MAX_BITS)]
MIDPOINTS = [0] + [1 << i for i in range(64)] + [1 << i | 1 << j for i, j in combinations(range(64), 2)]


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def fingerprints(block: TextBlock, size: int) -> np.ndarray:
    """The fingerprint of each text; a text with fewer than `size` words is one shingle, one without words gives zero."""
    lowered = LOWER[block.data]
    words = find_words(block, SPACE, lowered)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1  # in the text of all words, joined by single spaces
    inside = np.repeat(words.starts - (ends - lengths), lengths + 1) + np.arange(ends[-1] + 1 if len(ends) else 0)
    joined = lowered[np.minimum(inside, len(lowered) - 1)] if len(inside) else lowered[:0]
    joined[ends] = 32
    data = joined.tobytes()

    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    rows = np.repeat(np.arange(len(block)), shingles)
    first = np.arange(len(rows)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[rows]
    last = np.minimum(first + size, words.first[rows + 1]) - 1
    begins, stops = (ends - lengths)[first], ends[last]

    ones = np.zeros((len(block), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(rows), BATCH):
        part = slice(at, at + BATCH)
        hashes = np.array([digest(data[a:b], SEED) for a, b in zip(begins[part].tolist(), stops[part].tolist(), strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cuts = np.flatnonzero(np.diff(rows[part], prepend=-1))
        ones[rows[part][cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def linked_nodes(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all `node` values at most `MAX_BITS` bits apart, directly or through others."""
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(signed(mask)).alias("mask")) for i, mask in enumerate(BYTE_CHOICES)])
    keyed = nodes.select("node", F.explode(choices).alias("c")).select("node", F.xxhash64("c.i", F.col("node").bitwiseAND(F.col("c.mask"))).alias("key"))
    # A group of up to CROWD nodes fits into the frame; in a larger one every frame holds more than CROWD.
    nearby = Window.partitionBy("key").orderBy("node").rowsBetween(-CROWD, CROWD)
    members = stored(keyed.withColumn("n", F.count("*").over(nearby)).filter("n > 1"), "byte-groups")
    few = members.filter(F.col("n") <= CROWD)
    a, b = few.select("key", F.col("node").alias("a")), few.select("key", F.col("node").alias("b"))
    compared = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (differing_bits(F.col("a"), F.col("b")) <= MAX_BITS))
    crowded = members.filter(F.col("n") > CROWD).select("node").distinct()
    return compared.select("a", "b").union(halfway_links(crowded)).distinct()


def halfway_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) of every node with the smallest node around each of its midpoints."""
    steps = F.array(*[F.lit(signed(m)) for m in MIDPOINTS])
    around = nodes.select("node", F.explode(steps).alias("step")).select("node", F.col("node").bitwiseXOR(F.col("step")).alias("midpoint"))
    smallest = around.groupBy("midpoint").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b < last").drop("last")
    return around.join(smallest, "midpoint").filter("node > b").select(F.col("node").alias("a"), "b").distinct()


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """(key, fingerprint, component_id) per document.

    `fingerprint` is a long whose bits are the fingerprint's.  `component_id` is
    the smallest key that links lead to, itself included.  Texts without words,
    also null ones, have the fingerprint zero and are linked like all others.
    Null keys are never the smallest: a component without any other key has a
    null id.  Repeated rows are copies; other columns are ignored.
    """
    sketch = lambda block: [fingerprints(block, size).view(np.int64)]
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = stored(annotate(rows, "text", [T.StructField("node", T.LongType())], sketch, ["key"]), "fingerprints")
    nodes = stored(rows.groupBy("node").agg(F.min("key").alias("first")), "distinct-fingerprints")
    components = stored(connected_components(linked_nodes(nodes)), "components")
    placed = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "placed-fingerprints")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_node = placed.join(smallest, "component").select("node", "component_id")
    return rows.join(by_node, "node").select(F.col("key").alias(key), F.col("node").alias("fingerprint"), "component_id")
