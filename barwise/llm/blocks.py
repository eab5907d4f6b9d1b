"""Whole texts as byte blocks: Arrow batches cut to a bounded size, words and word hashes in numpy.

Python operators read Arrow batches whose texts lie in one UTF-8 buffer.  A
`TextBlock` is a run of whole rows of such a batch, about `BLOCK_BYTES` long,
so that the arrays a task makes stay small whatever the batch size is (a
single longer text makes a longer block).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from barwise.sources.store import fresh_dir

BLOCK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything except digits, lower-case ASCII letters and bytes of non-ASCII characters.
NOT_ALNUM = np.ones(256, dtype=bool)
NOT_ALNUM[48:58] = NOT_ALNUM[97:123] = NOT_ALNUM[128:] = False

MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class TextBlock:
    """Texts of consecutive rows: bytes, and where each row's text starts and ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    column: pa.Array

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> list[str]:
        """The texts; a null text is an empty one."""
        return [x or "" for x in self.column.to_pylist()]


@dataclass
class Words:
    """Words of a block in order: byte positions, the row of each, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_block(column: pa.Array) -> TextBlock:
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    low = offsets[0] if len(offsets) else 0
    raw = np.frombuffer(data, dtype=np.uint8)[low : offsets[-1]] if data is not None and len(filled) else np.zeros(0, np.uint8)
    return TextBlock(raw, offsets[:-1] - low, offsets[1:] - low, column)


def row_runs(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs whose texts hold about `limit` bytes."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i - start
            start, total = i, 0
        total += int(size) + 1
    if start < len(sizes):
        yield start, len(sizes) - start


def find_words(block: TextBlock, separators: np.ndarray, lowered: np.ndarray | None = None) -> Words:
    """Maximal runs of non-separator bytes that do not cross a row's end."""
    inside = ~separators[block.data if lowered is None else lowered]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = block.ends > block.starts
    heads, tails = block.starts[full], block.ends[full] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.append(np.searchsorted(starts, block.starts), len(starts))
    rows = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(starts, ends, rows, first)


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier modulo 2^64, and of its inverse."""
    if not _powers or len(_powers[0]) < size:
        inverse = pow(MULTIPLIER, -1, 1 << 64)
        size = max(size, 2 * BLOCK_BYTES)
        for x in (MULTIPLIER, inverse):
            factors = np.full(size, x, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors, dtype=np.uint64))
        del _powers[:-2]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from one running sum over the block."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts] + (words.ends - words.starts).astype(np.uint64))


def hash_phrase(phrase: Sequence[str]) -> list[int]:
    """`hash_words` of single words."""
    block = text_block(pa.array([" ".join(phrase)], pa.string()))
    return hash_words(block.data, find_words(block, SPACE)).tolist()


def shingle_hashes(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of a row, and the index of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total = total * np.uint64(MULTIPLIER) + hashes[i : i + n]
    at = np.flatnonzero(words.rows[:n] == words.rows[size - 1 :])
    return mix(total[at]), at


def annotate(
    df: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    compute: Callable[[TextBlock], Sequence],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts; existing columns of those names are replaced.

    `compute` gets a `TextBlock` and returns one array per field.  `keep` names
    the columns to return beside them (default: all); the text itself only goes
    back to Spark if it is among them.
    """
    names = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            for start, count in row_runs(texts):
                out = compute(text_block(texts.slice(start, count)))
                added = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(out, list(arrow)[len(kept) :], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(start, count) for i in range(len(kept))] + added, schema=pa.schema([pa.field(batch.schema.field(i).name, batch.schema.field(i).type) for i in range(len(kept))] + list(arrow)[len(kept) :]))

    return source.mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
