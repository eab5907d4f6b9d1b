"""Alignment of two tokenizers against whole texts tokenised by their own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from barwise.llm import token_alignment
from barwise.llm.token_alignment import align_tokens, byte_letters, piece_bytes

# All texts are made up for these tests.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n  and\tlines \r\n",
    "It's <|endoftext|> and <s> or </s>, isn't it?  ",
    "naïve façade — 東京 𝒳 ﬁ ½   no break 　x",
    "a▁b is not given back",
    "zero ​ width, é and \x1c \x00 control",
    "don't  'll 'S 123456 +++ ---",
    "x" * 3000 + " " * 500 + "y",
    "the cat sat on the mat. " * 40,
    "\n",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(rows, byte_bpe, piece_model):
    first = Tokenizer.from_file(byte_bpe)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    letters = byte_letters()
    links, out, counts = {}, {}, Counter()
    for key, text in rows:
        links[key], out[key] = [], (0, 0, 0, 0, "")
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        sides = [[(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a], [(i, piece_bytes(second.id_to_piece(i))) for i in b]]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            continue
        owner = [[n for n, (_, x) in enumerate(side) for _ in x] for side in sides]
        links[key] = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*owner, strict=True))]
        counts.update(links[key])
        ends = [{sum(len(x) for _, x in side[: n + 1]): n + 1 for n in range(len(side))} for side in sides]
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(",".join(map(str, a[i : ends[0][end]])) + "|" + ",".join(map(str, b[j : ends[1][end]])))
            i, j = ends[0][end], ends[1][end]
        out[key] = (len(a), len(b), len(groups), len(links[key]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return {k: (*v[:4], sum(counts[x] == highest[x[1]] for x in links[k]), sum(counts[x] for x in links[k]), v[4]) for k, v in out.items()}


@pytest.mark.parametrize("share", [0.01, 1e-9])
def test_alignment_equals_whole_texts(spark, monkeypatch, files, share):
    monkeypatch.setattr(token_alignment, "FREQUENT", share)
    monkeypatch.setattr(token_alignment, "COPIED", 10 * share)
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "House", "of", "Über", "x1", "(and", "so)", "tokenisation", "re-use,", "42.7", "don't"]) + rng.choice(["", "", ".", "ing", "\n", "  "])
    texts = TEXTS + [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(60)] + TEXTS[3:6] * 20
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id bigint, text string, copies int, text_key string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files).collect()}
    assert got == plain_alignment(rows, *files)
    assert got[6][0] == 0 and got[5][0] > 0


def test_alignment_of_an_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *files).count() == 0
