"""Near-duplicate documents by HyperMinHash.

A document is the set of its distinct word shingles.  Hashing splits the set
into 128 buckets; of each bucket's smallest hash a 16-bit register keeps the
number of leading zeros and ten more bits.  Then:

1. Equal sets become one node, so exact copies cost nothing further.
2. Nodes that share a band of registers are candidates.  Each is compared with
   the band's most central node only, never with all: first by the similarity
   that the registers estimate, corrected for chance collisions, then by the
   full sets.  Confirmed links form components.
3. Bands whose nodes are still in different components are searched exactly:
   two sets that are similar enough must share one of their rarest shingles
   (prefix filter), at a place that leaves room for the required overlap.  This
   finds the links between members of large groups that step 2 never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import LOWER, SPACE, TextBlock, Words, annotate, find_words, hash_words, mix, shingle_hashes, stored
from barwise.llm.components import connected_components

BUCKET_BITS, MANTISSA_BITS = 7, 10
REGISTERS = 1 << BUCKET_BITS
BAND = 5


def shingle_sets(block: TextBlock, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    lowered = LOWER[block.data]
    words = find_words(block, SPACE, lowered)
    hashes = hash_words(lowered, words)
    shingles, at = shingle_hashes(hashes, words, size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for row, count in enumerate(words.counts().tolist()):
        if count >= size:
            sets.append(np.unique(shingles[cuts[row] : cuts[row + 1]]))
        elif count:
            whole, _ = shingle_hashes(hashes[words.first[row] : words.first[row + 1]], _one_row(count), count)
            sets.append(mix(whole + np.uint64(count)))
        else:
            sets.append(shingles[:0])
    return sets


def _one_row(count: int):
    empty = np.zeros(count, np.int64)
    return Words(empty, empty, empty, np.array([0, count]))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, 128) registers: 0 for an empty bucket, else leading zeros and mantissa of its smallest hash, plus one."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    sizes = np.array([len(s) for s in sets])
    if sizes.sum():
        hashes = np.concatenate(sets)
        place = np.repeat(np.arange(len(sets)), sizes) * REGISTERS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))  # sets are sorted: the first of a bucket is its smallest
        rest = (hashes[first] & np.uint64((1 << 64 - BUCKET_BITS) - 1)).astype(np.float64) + 1
        mantissa, exponent = np.frexp(rest)
        zeros = np.minimum(64 - BUCKET_BITS + 1 - exponent, 62)
        out.ravel()[place[first]] = (zeros << MANTISSA_BITS) + ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64) + 1
    return out


def chance_collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability that a register agrees although the smallest hashes differ, for set sizes a and b.

    Registers with the same number of leading zeros agree in one of 2^10 cells;
    the chance that both minima fall into a cell is integrated per number of
    zeros.
    """
    a, b = (np.maximum(x / REGISTERS, 1.0) for x in (a, b))
    total = a + b - 1
    zeros = np.arange(1, 40)
    low, high = 0.5**zeros, 0.5 ** (zeros - 1)
    inside = (1 - low) ** total[:, None] - (1 - high) ** total[:, None]
    return (a * b / total) * (inside * (high - low) / (1 << MANTISSA_BITS)).sum(axis=1)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of set pairs from their registers (rows of `a` and `b`)."""
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / used
    chance = chance_collisions(size_a, size_b)
    return (equal - chance) / (1 - chance)


def sketch_documents(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(key, text_key, n_shingles, node, registers) per document; equal sets have the same 64-bit node."""

    def sketch(block: TextBlock):
        sets = shingle_sets(block, size)
        nodes = np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
        return np.array([len(s) for s in sets], np.int64), mix(nodes).view(np.int64), [r.tobytes() for r in registers(sets)]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()), T.StructField("registers", T.BinaryType())]
    return annotate(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")), "text", fields, sketch, ["key", "text_key"])


def band_rows(nodes: DataFrame) -> DataFrame:
    """(band, node): one row per node and band of registers that isn't empty."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.struct(F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND)).alias("part"), i.alias("i")),
    )
    rows = nodes.select("node", F.explode(bands).alias("b")).filter(F.col("b.part") != F.lit(bytes(2 * BAND)))
    return rows.select(F.xxhash64("b.i", "b.part").alias("band"), "node")


def shared_bands(bands: DataFrame) -> DataFrame:
    """(band, node, n): the bands that n > 1 nodes share."""
    return bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")


def central_pairs(shared: DataFrame) -> DataFrame:
    """(a, b): every node that shares a band, with the most central node of each of its bands.

    A node is central if its bands are shared by many: in a group of edited
    copies that is the original or the least edited copy, to which most others
    are similar.  The central node is paired with itself.
    """
    central = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    heads = shared.join(central, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("head"))
    return shared.join(heads, "band").select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()


def undecided_nodes(shared: DataFrame, components: DataFrame) -> DataFrame:
    """(node): the nodes that share a band with a node of another component."""
    placed = shared.select("band", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return placed.join(mixed, "band", "left_semi").select("node").distinct()


def compare_pairs(pairs: DataFrame, nodes: DataFrame, columns: list[str], test) -> DataFrame:
    """Pairs (a, b) that pass `test`, which gets the given node columns of both sides and returns a mask."""
    sides = pairs
    for side in "ab":
        sides = sides.join(nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                mask = test(*[part.column(part.schema.get_field_index(f"{c}_{s}")) for c in columns for s in "ab"])
                yield part.select(["a", "b"]).filter(pa.array(mask))

    return sides.mapInArrow(run, "a bigint, b bigint")


def estimated_above(limit: float):
    def test(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> np.ndarray:
        if not len(a):
            return np.zeros(0, bool)
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        return estimate_similarity(a, b, np.asarray(size_a, dtype=float), np.asarray(size_b, dtype=float)) >= limit

    return test


def shared_at_least(percent: int):
    def test(a: pa.Array, b: pa.Array) -> np.ndarray:
        mask = np.zeros(len(a), bool)
        for i in range(len(a)):
            x, y = (s[i].values.to_numpy(zero_copy_only=False) for s in (a, b))
            common = len(np.intersect1d(x, y, assume_unique=True))
            mask[i] = 100 * common >= percent * (len(x) + len(y) - common)
        return mask

    return test


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(h, before, place, node, component, n_shingles): each set's rarest shingles, as many as the prefix filter needs.

    The order is by the number of these sets that have a shingle, counted
    exactly.  Shingles of one set only come first and can't make a pair, so they
    are left out, but they take up places: a set with many of its own has no row
    left.  `before` is the next rarer shared shingle of the same set, null for
    the rarest.
    """
    rows = sets.select("node", F.explode("shingles").alias("h"))
    counts = rows.groupBy("h").agg(F.count("*").alias("n")).filter("n > 1")
    shared = rows.join(counts, "h").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("shared"))
    placed = sets.select("node", "component", "n_shingles").join(shared, "node").withColumn("own", F.col("n_shingles") - F.size("shared"))
    wanted = F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1 - F.col("own")
    rarest = F.slice("shared", F.lit(1), F.greatest(wanted, F.lit(0)).cast("int"))
    lists = placed.select("node", "component", "n_shingles", "own", rarest.alias("rarest"))
    chosen = lists.select("node", "component", "n_shingles", "own", "rarest", F.posexplode("rarest").alias("i", "r"))
    before = F.when(F.col("i") > 0, F.get("rarest", F.col("i") - 1)["h"])
    return chosen.select(F.col("r.h").alias("h"), before.alias("before"), (F.col("own") + F.col("i")).alias("place"), "node", "component", "n_shingles")


def prefix_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a rare shingle and can still reach the similarity.

    Where both sets also share the next rarer shingle, that one already makes the pair.
    """
    rows = stored(rare_shingles(sets, percent), "rare-shingles")
    a, b = (rows.select("h", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n_shingles", "place", "before")]) for s in "ab")
    needed = percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    room = [(F.col(f"n_shingles_{s}") - F.col(f"place_{s}")) * (100 + percent) >= needed for s in "ab"]
    new = F.coalesce(F.col("before_a") != F.col("before_b"), F.lit(True))
    joined = a.join(b, (a["h"] == b["h"]) & (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & room[0] & room[1] & new)
    return joined.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def similar_nodes(docs: DataFrame, sketches: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(node, component) of nodes that are linked with another one."""
    nodes = sketches.filter("n_shingles > 0").groupBy("node").agg(F.min(F.struct("key", "text_key")).alias("own"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    nodes = stored(nodes, "distinct-sets")
    shared = stored(shared_bands(band_rows(nodes)), "shared-bands")
    met = stored(central_pairs(shared), "band-pairs")
    active = met.select(F.col("a").alias("node")).distinct()
    wanted = nodes.join(active, "node").select("node", "n_shingles", "registers", "own.*")

    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    own_text = wanted.alias("w").join(texts.alias("t"), F.expr("w.text_key = t.text_key and w.key <=> t.key")).select("w.node", "w.n_shingles", "w.registers", "t.text")

    def full_sets(block: TextBlock):
        return [[s.view(np.int64) for s in shingle_sets(block, size)]]

    sets = annotate(own_text, "text", [T.StructField("shingles", T.ArrayType(T.LongType()))], full_sets, ["node", "n_shingles", "registers"])
    sets = stored(sets.dropDuplicates(["node"]), "shingle-sets")

    margin = percent / 100 - 0.2  # over five standard deviations of the estimate
    close = compare_pairs(met.filter("a <> b"), sets, ["registers", "n_shingles"], estimated_above(margin))
    links = stored(compare_pairs(close, sets, ["shingles"], shared_at_least(percent)), "similar-pairs")
    components = stored(connected_components(links), "components")
    undecided = sets.join(undecided_nodes(shared, components), "node", "left_semi")
    labelled = undecided.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = stored(compare_pairs(prefix_pairs(labelled, percent), sets, ["shingles"], shared_at_least(percent)), "similar-pairs")
    if more.isEmpty():
        return components
    return connected_components(more.union(components.toDF("a", "b")))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) per document.

    Documents are linked if `percent` of the shingles in either are in both.
    `component_id` is the smallest key that links lead to; `kept` is true where
    it is the document's own.  A text without words has no shingles, is linked
    with nothing and is kept.  Null keys are never the smallest: such a document
    is kept only if its component has no other key.  Repeated rows are copies.
    """
    sketches = stored(sketch_documents(docs, key, text, size), "sketches")
    components = stored(similar_nodes(docs, sketches, key, text, size, percent), "components")
    firsts = sketches.filter("n_shingles > 0").groupBy("node").agg(F.min("key").alias("first"))
    firsts = stored(firsts.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "first-keys")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    by_node = firsts.join(smallest, "component").select("node", "component_id")
    rows = sketches.select("key", "n_shingles", "node")
    grouped = rows.filter("n_shingles > 0").join(by_node, "node").select("key", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    result = grouped.union(alone)
    return result.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
