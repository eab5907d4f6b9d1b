"""SimHash groups and hard negatives against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barwise.llm import hard_negatives, simhash


def made_up_texts(seed=3):
    """Texts of invented words: a crowd of slightly edited copies, small groups, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n", "One", "one", "one two", "One  TWO", "é ü", "long " * 70_000]
    for length, copies in ((400, 250), (200, 12), (60, 5)):
        original = [word() for _ in range(length)]
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(length)] = word()
            texts.append("\t".join(copy))
    return texts + [" ".join(word() for _ in range(50)) for _ in range(40)] + texts[10:14] * 3


def plain_fingerprint(text, size):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints):
    component = {k: k for k in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if component[b] < component[a] and (x ^ y).bit_count() <= 4:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("crowd", [3, 64])
def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    got = simhash.group_by_fingerprint(docs, size=4).collect()
    expected = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == expected
    assert {r.doc_id: r.component_id for r in got} == plain_components(expected)


def test_fingerprints_of_an_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.group_by_fingerprint(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "alone in here")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.group_by_fingerprint(docs).collect() if r.doc_id) == [(5, 5)]


def made_up_vectors(clusters, scale=1.0, seed=5):
    """Clustered vectors with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 12)) * scale
    rows = [(i, (centres[i % clusters] + rng.normal(size=12) * 0.05 * scale).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400, rows[7][1], 1), (410, rows[7][1], 1), (420, None, 1), (430, [float("nan")] * 12, 1), (440, [None] + [0.5] * 11, 2)]
    return rows + [(450, rows[3][1], None), (460, [0.5, 0.25], 1), (470, [], 2), (480, [float("inf")] * 12, 0), (None, rows[3][1], 1)]


def plain_negatives(rows, every):
    usable = [(i, [int(np.floor(256 * x)) for x in v] + [0] * (12 - len(v)), c) for i, v, c in rows if None not in (i, v, c) and None not in v and np.isfinite(v).all()]
    found = set()
    for i, v, c in usable:
        if i % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), j, d) for j, w, d in usable if j != i)
        for p, j, d in [r for r in ranked if r[2] == c][:5]:
            fitting = [(n, k) for n, k, e in ranked if e != c and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fitting[:3], 1)}
    return found


@pytest.mark.parametrize(("clusters", "scale", "slice_size"), [(400, 1.0, 4096), (6, 1.0, 4096), (6, 1.0, 9), (40, 3e5, 4096)])
def test_negatives_equal_all_pairs(spark, monkeypatch, clusters, scale, slice_size):
    monkeypatch.setattr(hard_negatives, "SLICE", slice_size)
    rows = made_up_vectors(clusters, scale)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 10) and len(got) == len({tuple(r) for r in got})


def test_bounds_spare_most_scores(monkeypatch):
    computed = []
    monkeypatch.setattr(hard_negatives.np, "einsum", lambda how, a, b, plain=np.einsum: computed.append(len(a)) or plain(how, a, b))
    monkeypatch.setattr(hard_negatives, "multiply", lambda a, b, exact: computed.append(len(a) * len(b)) or a @ b.T)
    vectors = np.floor(np.array([v for _, v, _ in made_up_vectors(20)[:400]]) * 256)
    anchors = hard_negatives.Anchors(np.arange(200), np.zeros(200), vectors[:200], *hard_negatives.span(vectors[:200]))
    low = (vectors[:200] ** 2).sum(axis=1) * 0.9
    row, anchor, scores = hard_negatives.score(anchors, vectors, low, np.full(200, 1e18))
    full = vectors @ vectors[:200].T
    assert set(zip(row, anchor, scores, strict=True)) == {(i, j, full[i, j]) for i, j in zip(*np.nonzero(full >= low), strict=True)}
    assert sum(computed) < 0.75 * full.size


def test_no_anchors(spark):
    table = spark.createDataFrame(made_up_vectors(6), "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
