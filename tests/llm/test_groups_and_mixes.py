"""Operators over pairs, sources and archives against brute force, an exact round trip and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import decontamination, jobs, near_duplicates, stages, url_filter, warc
from barwise.llm.blocks import stored


def made_up_texts(seed=1):
    """Texts of invented words: originals, edited copies in a large group, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n", "One", "one", "one two", "One  TWO"]
    for copies, edits in ((60, 6), (12, 2), (5, 1)):
        original = [word() for _ in range(60)]
        texts.append(" ".join(original))
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(60)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(50)) for _ in range(40)]
    return texts + texts[8:12] * 3


def brute_components(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()
    parent = {k: k for k in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in keys}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == brute_components(rows, size, percent)


def test_leaks_survive_edits(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(30)] for _ in range(5)]
    filler = lambda n: [word() for _ in range(n)]
    edited = [w if i % 6 else word() for i, w in enumerate(items[1])]
    docs = [filler(100) + items[0] + filler(9), filler(5) + edited, filler(200), items[2][:8] + filler(50), None]
    docs = [(i, " ".join(d) if d else None) for i, d in enumerate(docs)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string"))
    scores = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(scores) == {(0, 0), (1, 1)} and scores[0, 0] == 1.0


def test_leaks_equal_alignment_of_all_pairs(spark):
    # Made-up words; every copy is edited at a regular or random distance, or has words added or left out.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (20, 36, 15, 24, 16)]
    every = lambda words, n: [word() if i % n == n - 1 else w for i, w in enumerate(words)]
    added = [x for i in range(0, 24, 2) for x in (*items[3][i : i + 2], word())]
    copies = [every(items[0], 5), every(items[1], 6), added, items[4][:5] + items[4][7:], items[1]]
    copies += [[word() if rng.random() < share else w for w in items[2]] for share in (0.1, 0.2, 0.25, 0.3) for _ in range(10)]
    docs = [[word() for _ in range(rng.randrange(150))] + c + [word() for _ in range(rng.randrange(90))] for c in copies]
    as_table = lambda rows, name: spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{name} bigint, text string")
    found = decontamination.find_leaks(as_table(docs, "doc_id"), as_table(items, "item_id"))
    ids = {w: i for i, w in enumerate({w for x in docs + items for w in x})}
    coded = lambda rows: [np.array([ids[w] for w in x]) for x in rows]
    scores = {(d, i): decontamination.align(x, y)[0] / len(x) for d, y in enumerate(coded(docs)) for i, x in enumerate(coded(items))}
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == {k: s for k, s in scores.items() if s >= 0.5}
    assert {(0, 0), (1, 1), (2, 3), (3, 4), (4, 1)} <= {k for k, s in scores.items() if s >= 0.5}


def test_short_items_align_in_full(spark):
    # Made-up questions and documents.
    items = [(0, "What is the capital of France?"), (1, "Which river runs through the town of Ulm?")]
    docs = [(0, "Paris, the capital of France, is large."), (1, "Q: what is the capital of France? A: Paris"), (2, "Say which river runs through the city of Ulm")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(1, 0, 1.0), (2, 1, 0.75)}


def test_mix_meets_its_targets(spark, sf001):
    rows = jobs.source_mix(spark, sf001).collect()
    source = {r.doc_id: r.source for r in jobs.documents(spark, sf001).select("doc_id", "source").collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    largest = max(r.size for r in rows)
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= largest for s in sizes)


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages, some with equal content.
    pages = [(1, "http://a.example/ x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (4, "u", ""), (5, "v", "long " * 50_000), (None, "w", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.register(spark)
    path = str(tmp_path / "warc")
    warc.page_records(df).write.format("warc").mode("append").save(path)
    back = spark.read.format("warc").option("payload", "true").load(path)
    rows = {r.record_id: r for r in back.collect()}
    for key, _, html in pages:
        row, data = rows[f"urn:page:{'' if key is None else key}"], (html or "").encode()
        assert (row.payload_length, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.record_type == ("revisit" if key in (1, 3, None) else "response")
        assert row.payload == (None if row.record_type == "revisit" else data)
    assert rows["urn:page:1"].refers_to == "urn:page:2"
    assert {r.record_id for r in back.filter("record_type = 'revisit'").collect()} == {"urn:page:1", "urn:page:3", "urn:page:"}


def test_url_rules_and_learned_verdicts(spark):
    urls = [f"https://shop{i}.good.com/item/{i}" for i in range(60)] + [f"http://x{i}.bad.net/casino/{i}" for i in range(60)]
    urls += ["https://shop7.other.org/item/9", "http://x9.other.org/casino/3", "HTTP://WWW.Good.com?x", None, "no url"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rows = [r for r in url_filter.filter_urls(pages, [("allow", "com/"), ("block", "bad.net/")]).orderBy("page_id").collect()]
    assert [r.rule for r in rows] == ["com/"] * 60 + ["bad.net/"] * 60 + [None] * 5
    assert [r.verdict for r in rows[120:122]] == ["allow", "block"]
    assert (rows[122].host, rows[122].path, rows[123].host, rows[124].path) == ("www.good.com", "", "", "")


def test_held_out_languages(spark, sf001):
    got = jobs.document_languages(spark, sf001).filter("held_out").join(jobs.documents(spark, sf001).filter("lang is not null").select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_stages_pass_on_columns_with_clashing_names(spark, tmp_path):
    rows = [(i, t, f"s{i % 2}" if i % 3 else None, i, "x", "y") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int, spans string, size string")
    path = str(tmp_path)
    spark.createDataFrame([(1, "nothing of this kind occurs here")], "item_id bigint, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    for stage in (stages.keep_good_documents, stages.drop_near_duplicates, stages.drop_benchmark_leaks, stages.drop_documents_with_secrets, stages.mix_sources):
        kept = stored(stage(spark, docs, path), "stage")  # as the pipeline does between stages
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert kept.select(*docs.columns).exceptAll(docs).count() == 0
