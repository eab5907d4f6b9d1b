"""Hard negatives: for anchors and their positives, rows of other labels that score almost as high.

Vectors are scaled and rounded down to whole numbers, so inner products are exact
and equal on every machine.  Anchors are taken in slices of bounded size; each
slice is sent to all tasks, which score their own rows against it.

The anchors of a slice form a spanning tree of short edges.  A row's score at an
anchor differs from its score at the parent anchor by at most the length of the
edge times the norm of the row.  Only where these bounds overlap the wanted
window is the score computed; elsewhere the bounds are handed on to the next
anchors.  The windows shrink while better rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.blocks import stored

#: Anchors sent to the tasks at a time.
SLICE = 4096
ROWS, WIDTH = 512, 256
EXACT = 2.0**53
LARGEST = 2.0**62
FOUND = "anchor long, slot int, score long, id long"


@dataclass
class Anchors:
    """A slice of anchors as a tree: every part of `order` follows the parents of its anchors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    order: list[np.ndarray]


@dataclass
class Windows:
    """The scores wanted of each anchor (rows) for each slot (columns), how many rows, and whether of its own label."""

    low: np.ndarray
    high: np.ndarray
    take: int
    same_label: bool


def whole_vectors(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """Scaled vectors, rounded down; shorter ones are filled up with zeros."""
    lists = column.cast(pa.large_list(pa.float64()))
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(lists.flatten().to_numpy() * scale)
    return out


def span(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Parent and edge length of every vector in a minimum spanning tree, and the vectors in parts, parents first."""
    n = len(vectors)
    parent, edge, depth = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    newest = 0
    for _ in range(n - 1):
        outside[newest] = False
        length = np.linalg.norm(vectors - vectors[newest], axis=1)
        closer = outside & (length < edge)
        parent[closer], edge[closer] = newest, length[closer]
        newest = int(np.argmin(np.where(outside, edge, np.inf)))
        depth[newest] = depth[parent[newest]] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    return parent, edge, [level[i : i + WIDTH] for level in levels for i in range(0, len(level), WIDTH)]


def multiply(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of all rows of `a` with all rows of `b`; whole-number arithmetic where doubles would round."""
    return a @ b.T if exact else a.astype(np.int64) @ b.T.astype(np.int64)


def score(anchors: Anchors, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, score) of all scores from `low` to `high` of the anchor, found through bounds."""
    norms = np.linalg.norm(rows, axis=1)
    exact = float(norms.max(initial=0)) * float(np.linalg.norm(anchors.vectors, axis=1).max()) < EXACT
    least, most = (np.empty((len(rows), len(anchors.ids))) for _ in range(2))
    found = []
    for i, part in enumerate(anchors.order):
        if i:
            slack = np.multiply.outer(norms, anchors.edge[part]) * (1 + 1e-9) + 1
            slack += np.abs(most[:, anchors.parent[part]]) * 1e-9  # rounding of large scores
            below, above = least[:, anchors.parent[part]] - slack, most[:, anchors.parent[part]] + slack
        else:
            below, above = np.full((len(rows), 1), -np.inf), np.full((len(rows), 1), np.inf)
        at, to = np.nonzero((above >= low[part]) & (below <= high[part]) | (i == 0))
        if 8 * len(at) > below.size:
            scores = multiply(rows, anchors.vectors[part], exact)[at, to]
        else:
            kind = float if exact else np.int64
            scores = np.einsum("ij,ij->i", rows[at].astype(kind), anchors.vectors[part[to]].astype(kind))
        below[at, to] = above[at, to] = scores
        least[:, part], most[:, part] = below, above
        wanted = (scores >= low[part[to]]) & (scores <= high[part[to]])
        found.append((at[wanted], part[to[wanted]], scores[wanted].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def best_rows(anchors: Anchors, windows: Windows, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The best rows of each anchor and slot among blocks of (ids, labels, vectors), as (anchor, slot, score, id)."""
    low = windows.low.astype(float)
    best = [np.zeros(0, np.int64)] * 4
    for ids, labels, vectors in blocks:
        row, anchor, scores = score(anchors, vectors, low.min(axis=1), windows.high.max(axis=1))
        fits = (labels[row] == anchors.labels[anchor]) == windows.same_label
        if windows.same_label:
            fits &= ids[row] != anchors.ids[anchor]
        row, anchor, scores = row[fits], anchor[fits], scores[fits]
        pair, slot = np.nonzero((scores[:, None] >= low[anchor]) & (scores[:, None] <= windows.high[anchor]))
        best = [np.concatenate(x) for x in zip(best, (anchor[pair], slot, scores[pair], ids[row[pair]]), strict=True)]
        order = np.lexsort((best[3], -best[2], best[1], best[0]))
        best = [x[order] for x in best]
        first = np.flatnonzero(np.diff(best[0] * low.shape[1] + best[1], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        full = rank == windows.take - 1
        low[best[0][full], best[1][full]] = best[2][full]
        best = [x[rank < windows.take] for x in best]
    return best


def search(rows: DataFrame, anchors: Anchors, windows: Windows, scale: int) -> DataFrame:
    """(anchor, slot, score, id, rank): the best rows of each anchor and slot; `anchor` is a place in the slice."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        width = anchors.vectors.shape[1]

        def blocks():
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    vectors = whole_vectors(part.column(2), scale, width)
                    fits = np.square(vectors).sum(axis=1) < LARGEST
                    yield part.column(0).to_numpy()[fits], part.column(1).to_numpy()[fits], vectors[fits]

        place, slot, scores, ids = best_rows(anchors, windows, blocks())
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(slot.astype(np.int32)), pa.array(scores), pa.array(ids)], ["anchor", "slot", "score", "id"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= windows.take)


def mine_slice(rows: DataFrame, chosen: pa.Table, width: int, scale: int, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """Hard negatives of one slice of anchors."""
    vectors = whole_vectors(chosen["vector"].combine_chunks(), scale, width)
    fits = np.square(vectors).sum(axis=1) < LARGEST
    ids, labels = (chosen[c].to_numpy()[fits] for c in ("id", "label"))
    anchors = Anchors(ids, labels, vectors[fits], *span(vectors[fits]))
    everything = np.full((len(ids), 1), LARGEST)
    near = search(rows, anchors, Windows(-everything, everything, positives, True), scale).toArrow()

    at, rank = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
    low, high = np.full((len(ids), positives), LARGEST), np.full((len(ids), positives), -LARGEST)
    scores = near["score"].to_pylist()
    low[at, rank] = [-(-lowest * s // 100) for s in scores]
    high[at, rank] = [highest * s // 100 for s in scores]
    found = search(rows, anchors, Windows(low, high, negatives, False), scale)
    names = pa.table({"anchor": at, "slot": rank, "anchor_id": ids[at], "positive_id": near["id"], "positive_score": near["score"]})
    joined = found.join(rows.sparkSession.createDataFrame(names), ["anchor", "slot"])
    return joined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(
    table: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchor` tells which rows are anchors.  The positives of an anchor are the
    `positives` best other rows of its label.  The negatives of each are the
    `negatives` best rows of other labels that score from `lowest` to `highest`
    percent of the positive.  Higher scores come first, ties by smaller key.

    Rows without key or label, and vectors that are null, hold a null or
    non-finite component or are too long for 64-bit scores take no part.
    Shorter vectors are filled up with zeros.  Repeated rows count as often as
    they occur, but never as positives of their own key.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = table.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), anchor.alias("anchor"))
    rows = source.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    found = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    slices, width = -(-found[0] // SLICE), found[1]
    if not slices:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = stored(rows.filter("anchor").drop("anchor"), "anchors") if slices > 1 else rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")
    parts = []
    for i in range(slices):
        chosen = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toArrow()
        if chosen.num_rows:
            parts.append(stored(mine_slice(rows, chosen, width, scale, positives, negatives, lowest, highest), "hard-negatives"))
    return reduce(DataFrame.union, parts)
