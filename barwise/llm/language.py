"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over windows of UTF-8 bytes, keeps
each filter's largest response in the window and maps these to language
probabilities (see `convnet`).  It is trained in numpy on a bounded sample of
labelled windows.  Every byte of every text is then read in consecutive
fixed-length windows, and a text's probabilities are the mean over its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import LOWER, TextBlock, annotate, text_block
from barwise.llm.convnet import ByteNetwork, fit

WINDOW = 256
UNDETERMINED = "und"

LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def cut_windows(block: TextBlock, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block's texts as (windows, bytes), and the row of each.

    Windows follow one another; the last one is moved back to end with the
    text.  A text shorter than a window is filled up with zero bytes.
    """
    sizes = block.ends - block.starts
    counts = -(-sizes // window)
    rows = np.repeat(np.arange(len(block)), counts)
    order = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    offsets = np.maximum(np.minimum(order * window, sizes[rows] - window), 0)
    data = np.concatenate((LOWER[block.data], np.zeros(window, np.uint8)))
    cut = data[(block.starts[rows] + offsets)[:, None] + np.arange(window)]
    short = np.flatnonzero(sizes[rows] < window)
    cut[short] *= np.arange(window) < sizes[rows[short]][:, None]
    return cut, rows


def train(texts: list[str], labels: list[str]) -> ByteNetwork:
    """Fit the network on labelled texts."""
    windows, rows = cut_windows(text_block(pa.array(texts, pa.string())))
    return fit(windows, np.array(labels)[rows])


def labelled_windows(docs: DataFrame, text: str, label: str, per_language: int, key: str) -> tuple[list[str], list[str]]:
    """About `per_language` windows of each language, one per chosen document.

    Documents are chosen by a hash of `key`, and so is the window's place in
    the text.  This sample is all that reaches the driver.
    """
    known = docs.filter(F.col(label).isNotNull() & (F.length(text) > 0)).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(F.lit("sample"), F.col(key)).alias("h")
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    spread = F.lit(1 << 20)
    place = F.pmod(F.shiftright("h", 20), spread) / spread
    rows = (
        known.filter(F.pmod("h", spread) < F.element_at(share, F.col("label")) * spread)
        .select("label", F.substring("text", (place * F.greatest(F.length("text") - WINDOW, F.lit(0))).cast("int") + 1, F.lit(WINDOW)).alias("text"))
        .collect()
    )
    pairs = sorted((r["label"], r["text"]) for r in rows)
    return [t for _, t in pairs], [lang for lang, _ in pairs]


def fit_language_model(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = 1000) -> ByteNetwork | None:
    """Train on a sample of at most about `per_language` windows a language; None without any labelled text."""
    texts, labels = labelled_windows(docs, text, label, per_language, key)
    return train(texts, labels) if texts else None


def identify_languages(docs: DataFrame, model: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score` (mean probability of that language) to every document.

    A null text, a text without letters, or a missing model gives `und` with
    score 0.  Ties go to the language that sorts first.  Repeated rows get
    equal answers.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a few hundred kilobytes, whatever the data

    def predict(block: TextBlock):
        net = shared.value
        names = np.full(len(block), UNDETERMINED, dtype=object)
        scores = np.zeros(len(block))
        letters = np.concatenate(([0], np.cumsum(LETTER[block.data])))
        spoken = letters[block.ends] > letters[block.starts]
        for i in np.flatnonzero(~spoken & (block.ends > block.starts)):
            spoken[i] = any(map(str.isalpha, block.column[int(i)].as_py()))
        if net is None or not spoken.any():
            return names, scores
        windows, rows = cut_windows(block)
        total = np.zeros((len(block), len(net.labels)))
        for at in range(0, len(windows), 64):
            np.add.at(total, rows[at : at + 64], net.probabilities(windows[at : at + 64]))
        total /= np.maximum(np.bincount(rows, minlength=len(block)), 1)[:, None]
        best = total.argmax(axis=1)
        names[spoken] = np.array(net.labels, dtype=object)[best[spoken]]
        scores[spoken] = np.minimum(total[np.arange(len(block)), best][spoken], 1.0)
        return names, scores

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, text, fields, predict, keep)
