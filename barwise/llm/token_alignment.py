"""How the tokens of two tokenizers line up over a corpus.

Documents are shuffled by their full text; every distinct text is tokenised and
aligned once, and what it adds to the corpus-wide counts is weighted by its number
of copies.  The measures of a text are then joined to the ids of its documents.

The first tokenizer is a byte-level BPE, read from its JSON file; the second is a
sentencepiece model.  Both see the text after one added space.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import TextBlock, annotate, stored

#: How byte-level BPE cuts a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs and texts that hold more than this part of all links or documents are joined by broadcast, so there are never more of them.
FREQUENT = 1 / 250_000
COPIED = 1 / 5_000

PAIR = T.StructType([T.StructField("pair", T.LongType()), T.StructField("n", T.LongType())])
FIELDS = [
    *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("groups_sha256", T.StringType()),
    T.StructField("pairs", T.ArrayType(PAIR)),
]


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_byte_bpe(file: bytes) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE file, without special tokens."""
    content = json.loads(file)
    vocabulary, letters = content["model"]["vocab"], byte_letters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of a byte-level vocabulary must stand in the order of their ids")
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentencepiece piece stands for."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class TokenAligner:
    """Aligns the tokens of both tokenizers over texts."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        ranks = read_byte_bpe(byte_bpe)
        self.first = tiktoken.Encoding("byte-bpe", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = [piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.first_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.second_lengths = np.array([len(p) for p in self.pieces])
        # Every id as text, followed by the sign between tokens of a group or the one that ends its side of the group.
        self.written = [f"{i}{sign}" for signs, n in ((",|", len(self.first_lengths)), (",;", len(self.pieces))) for sign in signs for i in range(n)]

    def align(self, text: str) -> tuple[tuple[int, int, int, int], str, np.ndarray, np.ndarray]:
        """Numbers of tokens, groups and links, digest of the groups, linked pairs and how often each occurs."""
        data = f" {text}".encode()
        a, b = (self.first.encode_ordinary(f" {text}"), self.second.encode(text)) if text else ([], [])
        if not a or self.first.decode_bytes(a) != data or b"".join([self.pieces[i] for i in b]) != data:
            return (0, 0, 0, 0), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = np.array(a), np.array(b)
        ends = np.zeros((2, len(data)), bool)  # the last byte of every token
        ends[0, np.cumsum(self.first_lengths[a]) - 1] = ends[1, np.cumsum(self.second_lengths[b]) - 1] = True
        cuts = ends[:, ends[0] | ends[1]]  # every stretch between two ends links one token of each side
        place = np.cumsum(cuts, axis=1) - cuts
        pairs, times = np.unique(a[place[0]] * len(self.pieces) + b[place[1]], return_counts=True)

        both = cuts[0] & cuts[1]
        group = np.cumsum(both) - both
        group_a, group_b = group[cuts[0]], group[cuts[1]]
        last_a, last_b = both[cuts[0]], both[cuts[1]]
        written = np.empty(len(a) + len(b), np.int64)  # the first side of each group, then its second
        sizes_a, sizes_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
        written[np.arange(len(a)) + np.append(0, sizes_b)[group_a]] = a + len(self.first_lengths) * last_a
        written[np.arange(len(b)) + sizes_a[group_b]] = b + len(self.pieces) * last_b + 2 * len(self.first_lengths)
        groups = "".join([self.written[i] for i in written.tolist()])[:-1]
        return (len(a), len(b), len(sizes_a), cuts.shape[1]), hashlib.sha256(groups.encode()).hexdigest(), pairs, times


@lru_cache(maxsize=1)
def load_aligner(byte_bpe: bytes, piece_model: bytes) -> TokenAligner:
    """One aligner for each worker process."""
    return TokenAligner(byte_bpe, piece_model)


def align_distinct_texts(texts: DataFrame, byte_bpe: bytes, piece_model: bytes) -> DataFrame:
    """Add sizes, digest and linked pairs to rows with `text`, which is dropped."""
    files = texts.sparkSession.sparkContext.broadcast((byte_bpe, piece_model))

    def compute(block: TextBlock):
        aligner = load_aligner(*files.value)
        sizes, digests, pairs, times = zip(*map(aligner.align, block.strings()), strict=True)
        offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
        linked = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "n"])
        return [*np.array(sizes, np.int64).T, list(digests), pa.ListArray.from_arrays(offsets, linked)]

    return annotate(texts, "text", FIELDS, compute, ["text_key", "copies"])


def count_pairs(aligned: DataFrame, second_size: int) -> DataFrame:
    """(pair, count, best): links of each pair in the whole corpus, and whether no other pair of its second token has more."""
    links = aligned.select("copies", F.explode("pairs").alias("p"))
    counts = links.groupBy("p.pair").agg(F.sum(F.col("p.n") * F.col("copies")).alias("count"))
    counts = stored(counts.withColumn("second", F.col("pair") % second_size), "pair-counts")
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    return stored(counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "ranked-pairs")


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(text_key, n_best, count_sum) of every text with links.

    Frequent pairs, of which there can only be few, are joined where the texts
    are; only links of rare pairs are shuffled.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(F.col("count") > total * FREQUENT)
    links = aligned.select("text_key", F.explode("pairs").alias("p")).select("text_key", "p.*")
    met = links.join(F.broadcast(frequent), "pair", "left")
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    common = met.filter("count is not null").groupBy("text_key").agg(*sums)
    rare = met.filter("count is null").select("text_key", "pair", "n").join(counts.filter(F.col("count") <= total * FREQUENT), "pair")
    return common.union(rare.groupBy("text_key").agg(*sums)).groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def join_to_documents(docs: DataFrame, measures: DataFrame, total: int) -> DataFrame:
    """Measures by document; texts with very many copies are joined by broadcast, so no task gets all of their documents."""
    copied = measures.filter(F.col("copies") > total * COPIED).withColumn("met", F.lit(True))
    met = docs.join(F.broadcast(copied), "text_key", "left")
    columns = [c for c in measures.columns if c != "text_key"]
    rest = met.filter("met is null").select(*docs.columns).join(measures, "text_key")
    return met.filter("met").select(*docs.columns, *columns).union(rest.select(*docs.columns, *columns))


def align_tokens(docs: DataFrame, byte_bpe: str | Path, piece_model: str | Path, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    `byte_bpe` and `piece_model` are the two tokenizers' files.  `n_a` and `n_b`
    count tokens.  Places where tokens of both sides end cut them into
    groups.  Each overlap of two tokens is a link; the count of a pair of ids is
    its number of links in the corpus.  `n_best` counts the links whose pair has
    the highest count of its second id, `count_sum` adds the counts of all links.
    `groups_sha256` is the digest of the ids by group (`a1,a2|b1;a3|b2,b3`).

    A text that is null or empty, or that its tokens don't give back, has zeros
    and an empty digest.  Repeated rows and rows with null keys are documents too.
    """
    files = Path(byte_bpe).read_bytes(), Path(piece_model).read_bytes()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    text_key = F.unhex(F.md5("text")).alias("text_key")
    texts = rows.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", text_key)
    aligned = stored(align_distinct_texts(texts, *files), "aligned-texts")
    second_size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    measures = aligned.drop("pairs").join(measure_links(aligned, count_pairs(aligned, second_size)), "text_key", "left")
    measures = stored(measures.fillna(0, ["n_best", "count_sum"]), "text-measures")
    total = measures.agg(F.sum("copies")).first()[0] or 0
    joined = join_to_documents(rows.select("key", text_key), measures, total)
    return joined.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
