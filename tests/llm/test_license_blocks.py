"""License templates are found wherever a plain scan of every block finds them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barwise.llm import licenses
from barwise.llm.license_texts import LICENSE_TEXTS

TEMPLATES = [
    ("short", "cc by nc"), ("twice", "a b a b"), ("notice", "you may copy this work if you keep this notice and name its authors"),
]


def every_block(words: list[str], template: str, containment: float) -> list[tuple[int, float, bool]]:
    phrase = template.split()
    size, found = len(phrase), []
    for start in range(len(words)):
        block = words[start : start + size]
        score, exact = len(set(block) & set(phrase)) / len(set(phrase)), block == phrase
        if score < containment:
            continue
        if found and start < found[-1][0] + size:
            if found[-1][2] and not exact:
                continue
            if not found[-1][2]:
                if not exact and score <= found[-1][1]:
                    continue
                found.pop()
        found.append((start, score, exact))
    return found


def edited(rng: random.Random, words: list[str]) -> list[str]:
    """A made-up quotation: some words replaced, left out or repeated."""
    out = []
    for w in words:
        out += rng.choices([[w], ["other"], [], [w, w]], [20, 1, 1, 1])[0]
    return out


@pytest.mark.parametrize("at_once", [7, licenses.BLOCKS_AT_ONCE])
def test_equals_a_scan_of_every_block(spark, monkeypatch, at_once):
    monkeypatch.setattr(licenses, "BLOCKS_AT_ONCE", at_once)
    rng = random.Random(2)
    vocabulary = sorted({w for _, t in TEMPLATES for w in t.split()}) + ["x", "y", "z"]
    texts = [[], ["cc"], "a b a b a b a b".split(), "cc by nc cc by nc by cc".split()]
    for size in (5, 50, 500, 5000):
        for _ in range(6):
            words = []
            while len(words) < size:
                quoted = rng.random() < 0.5
                words += edited(rng, rng.choice(TEMPLATES)[1].split()) if quoted else rng.choices(vocabulary, k=rng.randint(1, 20))
            texts.append(words)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id int, text string").repartition(3)
    # Scoring runs in this process too, so that the size of the parts holds there.
    ordered = licenses.order_templates(df, TEMPLATES, 0.8)
    rows = {r["doc_id"]: r["matches"] for r in licenses.find_licenses(df, TEMPLATES, 0.8).collect()}
    for i, words in enumerate(texts):
        hashes = np.array(licenses.hash_phrase(words), np.uint64)
        for number, (_, template) in enumerate(TEMPLATES):
            want = every_block(words, template, 0.8)
            assert [(m["start"], m["containment"], m["exact"]) for m in rows[i] if m["template"] == number] == want
            hits = np.flatnonzero(np.isin(hashes, ordered[number].prefix))
            assert (licenses.matching_blocks(ordered[number], hashes, hits) if len(hits) else []) == want


def test_whole_license_texts_are_named(spark):
    rows = [(label, "Some header\n" + text.replace("software", "program")) for label, text in LICENSE_TEXTS.items()]
    rows.append((None, "The software comes with a copy of the notice, and all conditions of use are listed above. " * 20))
    names = [label for label, _ in licenses.TEMPLATES]
    for r in licenses.find_licenses(spark.createDataFrame(rows, "label string, text string")).collect():
        found = {names[m["template"]] for m in r["matches"]}
        assert r["label"] in found if r["label"] else not found
