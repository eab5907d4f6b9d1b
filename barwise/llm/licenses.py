"""License scans: an exact set-similarity join of text blocks with license templates.

A template is a short phrase or paragraph.  A text block is any run of as many
consecutive words as the template has; it matches if it contains at least a
given share of the template's distinct words.  To find every such block without
comparing all of them:

* tokens are ordered by how often they occur in the whole corpus, rarest first;
* a block that shares `need` of a template's n tokens must hold one of its
  n - need + 1 rarest (prefix filter), so only these are looked up;
* texts with fewer than `need` words are skipped (length filter);
* the template's words up to each position of the text are counted once; a block
  between whose ends stand fewer than `need` of them is dropped before its words
  are compared (positional filter).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import LOWER, NOT_ALNUM, TextBlock, annotate, find_words, hash_phrase, hash_words
from barwise.llm.license_texts import LICENSE_TEXTS


def paragraphs(label: str, text: str) -> list[tuple[str, str]]:
    """A template for each paragraph of a license text, so that a text quoting only some of them is found."""
    words = (re.findall("[0-9a-z\x80-\U0010ffff]+", p.lower()) for p in text.split("\n\n"))
    return [(label, " ".join(w)) for w in words if w]


#: (label, template words); several templates may share a label.
TEMPLATES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("all-rights-reserved", "copyright all rights reserved"),
    *(template for label, text in LICENSE_TEXTS.items() for template in paragraphs(label, text)),
)

BLOCKS_AT_ONCE = 4096

MATCH = T.StructType(
    [
        T.StructField("template", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("containment", T.DoubleType()),
        T.StructField("exact", T.BooleanType()),
    ]
)


@dataclass
class Template:
    words: np.ndarray  # word hashes in order
    tokens: np.ndarray  # distinct words, rarest in the corpus first
    need: int  # tokens a block must share

    @property
    def prefix(self) -> np.ndarray:
        return self.tokens[: len(self.tokens) - self.need + 1]


def count_tokens(docs: DataFrame, tokens: np.ndarray, text: str = "text") -> dict[int, int]:
    """How often each of the given word hashes occurs in all texts."""
    vocabulary = np.sort(tokens)

    def count(block: TextBlock):
        lowered = LOWER[block.data]
        words = find_words(block, NOT_ALNUM, lowered)
        hashes = hash_words(lowered, words)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        found = np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        return [[found.tolist()] + [None] * (len(block) - 1)]

    counts = annotate(docs, text, [T.StructField("counts", T.ArrayType(T.LongType()))], count, keep=[])
    totals = counts.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    return {int(vocabulary[r["pos"]]): r["n"] for r in totals}


def order_templates(docs: DataFrame, templates: Sequence[tuple[str, str]], containment: float, text: str = "text") -> list[Template]:
    words = [np.array(hash_phrase(t.split()), np.uint64) for _, t in templates]
    frequency = count_tokens(docs, np.unique(np.concatenate(words)), text)
    ordered = []
    for w in words:
        tokens = np.array(sorted(set(w.tolist()), key=lambda x: (frequency.get(x, 0), x)), np.uint64)
        ordered.append(Template(w, tokens, math.ceil(containment * len(tokens))))
    return ordered


def matching_blocks(template: Template, hashes: np.ndarray, hits: np.ndarray) -> list[tuple[int, float, bool]]:
    """(start, containment, exact) of the blocks of one text opened by prefix tokens at `hits`.

    All exact blocks are returned.  An inexact one is left out if it overlaps an
    exact one; of overlapping inexact ones the better replaces the earlier.
    """
    length, count = len(template.words), len(hashes)
    before = np.concatenate([[0], np.cumsum(np.isin(hashes, template.tokens))])
    # Block starts up to `length` - 1 words ahead of a hit, marked by where they begin and end.
    edges = np.bincount(np.maximum(hits - length + 1, 0), minlength=count + 1) - np.bincount(hits + 1, minlength=count + 1)
    starts = np.flatnonzero(np.cumsum(edges[:count]))
    starts = starts[before[np.minimum(starts + length, count)] - before[starts] >= template.need]
    found: list[tuple[int, float, bool]] = []
    for part in range(0, len(starts), BLOCKS_AT_ONCE):  # bounds memory in long texts
        for start, score, exact in _good_blocks(template, hashes, starts[part : part + BLOCKS_AT_ONCE]):
            overlaps = bool(found) and start < found[-1][0] + length
            if overlaps and not found[-1][2] and (exact or score > found[-1][1]):
                found[-1] = (start, score, exact)
            elif exact or not overlaps:
                found.append((start, score, exact))
    return found


def _good_blocks(template: Template, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, float, bool]]:
    at = starts[:, None] + np.arange(len(template.words))
    inside = at < len(hashes)
    blocks = hashes[np.minimum(at, len(hashes) - 1)]
    shared = sum(((blocks == t) & inside).any(axis=1).astype(np.int64) for t in template.tokens)
    good = np.flatnonzero(shared >= template.need)
    exact = ((blocks[good] == template.words) & inside[good]).all(axis=1)
    return zip(starts[good].tolist(), (shared[good] / len(template.tokens)).tolist(), exact.tolist(), strict=True)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `n_words` and `matches` (template number, first word, containment, word for word or not).

    A null or empty text has no words and no matches.  Words are runs of digits,
    letters and non-ASCII characters, with A-Z lower-cased.  Repeated rows get
    equal answers.
    """
    ordered = docs.sparkSession.sparkContext.broadcast(order_templates(docs, templates, containment, text))

    def scan(block: TextBlock):
        lowered = LOWER[block.data]
        words = find_words(block, NOT_ALNUM, lowered)
        hashes = hash_words(lowered, words)
        counts = words.counts()
        matches: list[list[tuple]] = [[] for _ in range(len(block))]
        for number, template in enumerate(ordered.value):
            hits = np.flatnonzero(np.isin(hashes, template.prefix))
            if not len(hits):
                continue
            rows, begins = np.unique(words.rows[hits], return_index=True)
            for row, own in zip(rows, np.split(hits, begins[1:]), strict=True):
                if counts[row] >= template.need:
                    first = words.first[row]
                    found = matching_blocks(template, hashes[first : words.first[row + 1]], own - first)
                    matches[row] += [{"template": number, "start": s, "containment": c, "exact": e} for s, c, e in found]
        return counts.astype(np.int64), pa.array(matches, pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int64()), ("containment", pa.float64()), ("exact", pa.bool_())])))

    return annotate(docs, text, [T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))], scan, keep)
