"""Benchmark decontamination: shared rare word pairs, then local alignment.

A copy that aligns well with a benchmark item keeps many of its pairs of
neighbouring words, whichever words were changed.  A fixed-size bitmap of the
pairs tells tasks which passages of the documents hold enough of them.  A passage
that shares as many as an alignment with the wanted score needs must share one of
the item's rarest, so only these join passages to items.  Then all shared pairs
are counted, and where there are enough, the two are aligned word by word
(Smith-Waterman), which scores copies with changed, missing or added words.
Neither step ever rules out an alignment that would reach the score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import LOWER, NOT_ALNUM, TextBlock, annotate, find_words, hash_words, shingle_hashes, stored

SEED_WORDS = 2
MIN_WORDS = 3
#: Items of up to so many words count only when all their words align: parts of them are common phrases.
SHORT_ITEM = 6
BITMAP_BITS = 22

HASHES = T.ArrayType(T.LongType())
PASSAGE = T.StructType([T.StructField("start", T.LongType()), T.StructField("words", HASHES), T.StructField("seeds", HASHES)])


def words_and_seeds(block: TextBlock):
    lowered = LOWER[block.data]
    words = find_words(block, NOT_ALNUM, lowered)
    hashes = hash_words(lowered, words)
    seeds, at = shingle_hashes(hashes, words, SEED_WORDS)
    return words, hashes.view(np.int64), seeds, at


def item_words(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Each item's words and word pairs as hashes, in order."""

    def split(block: TextBlock):
        words, hashes, seeds, at = words_and_seeds(block)
        cuts = np.searchsorted(at, words.first[1:-1])
        return np.split(hashes, words.first[1:-1]), np.split(seeds.view(np.int64), cuts)

    fields = [T.StructField("item_words", HASHES), T.StructField("grams", HASHES)]
    return annotate(benchmark.select(F.col(item).alias("item_id"), F.col(text).alias("text")), "text", fields, split, ["item_id"])


def bitmap(hashes: DataFrame) -> np.ndarray:
    """2^22 bits, set where a hash of the column `h` falls; at most 2^16 rows reach the driver."""
    place = F.shiftrightunsigned("h", 64 - BITMAP_BITS)
    rows = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).collect()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for r in rows:
        bits[r["at"]] = r["bits"]
    return bits.view(np.uint64)


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def seeded_passages(docs: DataFrame, text: str, bits: np.ndarray, reach: int, fewest: int, words_too: bool = False) -> DataFrame:
    """Add `passages`: stretches of each text with at least `fewest` seeds, with their words if asked for.

    A passage is twice as long as `reach` and the next may start `reach` words
    later, so that every alignment of up to `reach` words lies within one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(block: TextBlock):
        words, hashes, seeds, at = words_and_seeds(block)
        hit = np.flatnonzero(in_bitmap(shared.value, seeds))
        rows = words.rows[at[hit]]
        part = (at[hit] - words.first[rows]) // reach
        edges = np.flatnonzero(np.diff(rows) | np.diff(part)) + 1
        begins = np.concatenate(([0], edges)) if len(hit) else edges
        stops = np.append(edges, len(hit))[: len(begins)]
        follows = (rows[begins[1:]] == rows[begins[:-1]]) & (part[begins[1:]] == part[begins[:-1]] + 1)
        stops[:-1] = np.where(follows, stops[1:], stops[:-1])
        passages: list[list[dict]] = [[] for _ in range(len(block))]
        for i in np.flatnonzero(stops - begins >= fewest).tolist():
            row, start = int(rows[begins[i]]), int(part[begins[i]]) * reach
            first, last = int(words.first[row]), int(words.first[row + 1])
            own = hashes[first + start : min(last, first + start + 2 * reach)] if words_too else None
            passages[row].append({"start": start, "words": own, "seeds": np.unique(seeds[hit[begins[i] : stops[i]]]).view(np.int64)})
        return [pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])))]

    return annotate(docs, text, [T.StructField("passages", T.ArrayType(PASSAGE))], cut, [c for c in docs.columns if c != text])


def rare_seeds(seeds: DataFrame, seeded: DataFrame) -> DataFrame:
    """(item_id, h): the pairs of each item of which every passage with `needed` of its pairs holds one.

    They are the rarest among the passages: all others together are fewer than `needed`.
    """
    frequency = seeded.select(F.explode("seeds").alias("h")).groupBy("h").agg(F.count("*").alias("passages"))
    commonest = Window.partitionBy("item_id").orderBy(F.desc("passages"), "h")
    met = seeds.join(frequency, "h").withColumn("so_far", F.sum("count").over(commonest))
    return met.filter("so_far >= needed").select("item_id", "h")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score (equal words +1; changed, missing or added ones -1) and last passage word."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words added in the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """(key, item_id, score, end_word): documents that hold a benchmark item or an edited copy.

    The score is the alignment's, divided by the item's number of words; 1 is a
    verbatim copy.  Items of up to six words must align in full, others with
    `min_score`.  One row per document and item, the best place.  Null and empty
    texts hold nothing.  Items of fewer than three words aren't searched for.
    Repeated items are reported under each id, repeated documents once.
    """
    size = F.size("item_words")
    # An alignment with the score s has at least s - 1 pairs of neighbouring equal words.
    least = F.when(size <= SHORT_ITEM, 1.0).otherwise(min_score)
    needed = F.greatest(F.ceil(size * least - 1e-9) - 1, F.lit(1))
    items = stored(item_words(benchmark, item, item_text).filter(size >= MIN_WORDS).withColumn("least", least).withColumn("needed", needed), "benchmark-items")
    longest, fewest = items.agg(F.max(size), F.min("needed")).first()
    reach = math.ceil((2 - min_score) * (longest or 1))  # the most words an alignment with that score can span
    seeds = stored(items.select("item_id", "needed", F.explode("grams").alias("h")).groupBy("item_id", "needed", "h").count(), "benchmark-seeds")
    bits = bitmap(seeds)
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("doc", F.xxhash64("key", "text"))

    def passages(texts: DataFrame, *columns: str, words_too: bool = False) -> DataFrame:
        cut = seeded_passages(texts, "text", bits, reach, fewest or 1, words_too)
        return cut.select("key", "doc", F.explode("passages").alias("p")).select(*columns)

    seeded = stored(passages(own, "doc", "p.start", "p.seeds"), "seeded-passages")
    met = seeded.select("doc", "start", F.explode("seeds").alias("h")).join(stored(rare_seeds(seeds, seeded), "rare-seeds"), "h")
    counted = met.select("doc", "start", "item_id").distinct().join(seeded, ["doc", "start"]).join(items.select("item_id", "grams", "needed"), "item_id")
    enough = F.size(F.filter("grams", lambda g: F.array_contains("seeds", g))) >= F.col("needed")
    pairs = stored(counted.filter(enough).select("doc", "start", "item_id"), "passage-items")
    texts = own.join(pairs.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    sides = passages(texts, "key", "doc", "p.start", "p.words", words_too=True).join(pairs, ["doc", "start"]).join(items.select("item_id", "item_words", "least"), "item_id")
    schema = T.StructType([sides.schema["key"], sides.schema["item_id"], sides.schema["least"], T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType())])

    def score(batches):
        for batch in batches:
            columns = {c: batch.column(batch.schema.get_field_index(c)) for c in ("item_words", "words", "start")}
            out = []
            for i in range(batch.num_rows):
                own_words = columns["item_words"][i].values.to_numpy(zero_copy_only=False)
                best, end = align(own_words, columns["words"][i].values.to_numpy(zero_copy_only=False))
                out.append((best / len(own_words), columns["start"][i].as_py() + end))
            ids = [batch.column(batch.schema.get_field_index(c)) for c in ("key", "item_id", "least")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], pa.int64())], names=schema.names)

    found = sides.mapInArrow(score, schema).filter(F.col("score") >= F.col("least"))
    best = found.groupBy("key", "item_id").agg(F.max(F.struct("score", F.negative("end_word").alias("e"))).alias("b"))
    return best.select(F.col("key").alias(key), "item_id", "b.score", F.negative("b.e").alias("end_word"))
