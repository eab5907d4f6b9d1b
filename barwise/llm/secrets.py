"""Secret scans: exact patterns, and a character network over every other candidate.

Assignments of passwords or tokens, access keys and long hexadecimal runs are
always reported.  Every other long token, or what they leave of it, is a candidate.
A small convolutional network reads the whole candidate and the characters
around it in overlapping windows; the one most like a secret decides.
It is trained on findings labelled by the patterns (a match is a secret) and by
their form (numbers, parts of addresses and plain words are mostly none); these
labels only serve the training, and such tokens are judged like all others.  As
a corpus may hold few secrets, as many examples are made up as there
are other tokens.  All different findings take part: tasks train on parts of
them from a common network, and the mean of their networks is the next common
one.  Every finding is held back from training once; the threshold is the
highest one that still recalls a given share of the secrets then.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left, bisect_right
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import MULTIPLIER, TextBlock, annotate, find_words, mix, stored
from barwise.llm.convnet import ByteNetwork, fit, mean_network, untrained

KINDS = ("assign", "access", "hex")
LEARNED = "token"
BEFORE, AFTER = 24, 48
STEP = 24
MIN_TOKEN = 12
PART_WINDOWS = 1 << 15  # windows that one task trains on at a time
SCORES = 100_000  # steps in which scores are counted

_ASSIGN = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_NOT_TOKEN = np.ones(256, dtype=bool)
_NOT_TOKEN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"]] = False
_KEY_BYTES = np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8)
_ADDRESS = re.compile(rb"^[0-9./-]+$|\.[a-z]{2,6}$")
_WORDS = re.compile(rb"[-+/_.=]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[-+/_.=]+(?:[A-Z]?[a-z]+|[A-Z]+))*[-+/_.=]*")

# The last part of an assignment, without the padding of Base64.
_VALUE = r"^(?:[A-Za-z0-9+/_.=-]*=)?([A-Za-z0-9+/_.-]{%d,})=*(?![A-Za-z0-9+/_.=-])" % MIN_TOKEN

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
CANDIDATE = T.StructType([*SPAN.fields, T.StructField("label", T.StringType()), T.StructField("context", T.BinaryType())])


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Exact matches as (kind, start, end) by start, then kind.  Positions are code points."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def token_label(token: bytes, before: bytes, after: bytes) -> str | None:
    """What the form of a token suggests for training: `address`, `word` or nothing.

    A token between a colon and an @ may be the password of a URL.
    """
    if before == b"@" or (after == b"@" and before != b":") or _ADDRESS.search(token.rstrip(b".")):
        return "address"
    return "word" if after != b"@" and _WORDS.fullmatch(token) else None


def split_at(start: int, end: int, spans: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """Cut start..end at sorted, separate spans: (start, end, whether a span covers the part)."""
    parts = []
    for a, b in spans:
        parts += [(start, min(a, end), False), (max(a, start), min(b, end), True)]
        start = b
    return [(a, b, known) for a, b, known in [*parts, (start, end, False)] if a < b]


def propose_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `spans` (pattern matches) and `candidates` (long tokens with their surroundings)."""

    def propose(block: TextBlock):
        spans = [pattern_spans(value) for value in block.strings()]
        covered: list[list[tuple[int, int]]] = []
        for own in spans:
            covered.append([])
            for _, a, b in own:
                if covered[-1] and a <= covered[-1][-1][1]:
                    a, last = covered[-1].pop()
                    b = max(b, last)
                covered[-1].append((a, b))
        tokens = find_words(block, _NOT_TOKEN)
        points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))  # bytes to code points
        candidates: list[list[dict]] = [[] for _ in range(len(block))]
        for i in np.flatnonzero(tokens.ends - tokens.starts >= MIN_TOKEN).tolist():
            row, first, last = int(tokens.rows[i]), int(tokens.starts[i]), int(tokens.ends[i])
            low, high = int(block.starts[row]), int(block.ends[row])
            shift = first - int(points[first] - points[low])  # tokens are ASCII
            own = covered[row]
            if own:
                own = own[bisect_right(own, first - shift, key=itemgetter(1)) : bisect_left(own, last - shift, key=itemgetter(0))]
            for start, end, known in split_at(first - shift, last - shift, own):
                if end - start < MIN_TOKEN:
                    continue
                s, e = start + shift, end + shift
                reach = AFTER + -(-max(e - s + STEP - AFTER, 0) // STEP) * STEP  # the token and at least STEP bytes more
                head = block.data[max(s - BEFORE, low) : s].tobytes().rjust(BEFORE, b"\0")
                tail = block.data[s : min(s + reach, high)].tobytes().ljust(reach, b"\0")
                label = "secret" if known else token_label(tail[: e - s], head[-1:], block.data[e : min(e + 1, high)].tobytes())
                candidates[row].append({"kind": LEARNED, "start": start, "end": end, "label": label, "context": head + tail})
        return [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans], candidates

    return annotate(docs, text, [T.StructField("spans", T.ArrayType(SPAN)), T.StructField("candidates", T.ArrayType(CANDIDATE))], propose, keep)


def windows(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Contexts as rows of equal length, each `STEP` bytes further on, and where each context's rows start."""
    sizes = np.array([len(c) for c in contexts], np.int64)
    counts = (sizes - BEFORE - AFTER) // STEP + 1
    first = np.cumsum(counts) - counts
    at = np.repeat(np.cumsum(sizes) - sizes - first * STEP, counts) + np.arange(counts.sum()) * STEP
    data = np.frombuffer(b"".join(contexts), np.uint8)
    return data[at[:, None] + np.arange(BEFORE + AFTER)], first


def secret_scores(network: ByteNetwork, rows: np.ndarray) -> np.ndarray:
    """The probability of a secret in each window."""
    secret = network.labels.index("secret")
    return np.concatenate([network.probabilities(rows[at : at + 256])[:, secret] for at in range(0, len(rows), 256)])


def highest(network: ByteNetwork, contexts: list[bytes]) -> np.ndarray:
    """For each context, the probability of a secret in the window where it is highest."""
    rows, first = windows(contexts)
    return np.maximum.reduceat(secret_scores(network, rows), first)


class SecretMaker:
    """Makes up secrets that look like known ones.

    `characters` has a row (length, character, n) for each character of the known
    secrets of each length.  A made-up secret has the length of a known one, and its
    characters are drawn from those of all known ones, from those of known ones of
    its length, or from all letters and digits, as generated keys have.
    """

    DRAWS = 4096

    def __init__(self, characters: list[tuple[int, int, int]]):
        counts = np.zeros((AFTER + 1, 256))
        for length, character, n in characters:
            counts[length, character] += n
        self.known = bool(characters)
        if self.known:
            self.lengths = self._draws(counts.sum(axis=1) / np.maximum(np.arange(AFTER + 1), 1))
            counts[0] = counts.sum(axis=0)
            counts[1, _KEY_BYTES] = 1
            self.characters = np.array([self._draws(row) if row.any() else np.zeros(self.DRAWS, np.int64) for row in counts], np.uint8)

    def _draws(self, counts: np.ndarray) -> np.ndarray:
        """Each index as often as its share of the counts."""
        return np.searchsorted(np.cumsum(counts) / counts.sum(), (np.arange(self.DRAWS) + 0.5) / self.DRAWS)

    def replace(self, rows: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that start `BEFORE` bytes ahead of a token, with a made-up secret in its place.

        Also returns which of them look like generated keys.  Equal windows with
        equal seeds get equal secrets.
        """
        if not self.known:
            return rows[:0], np.zeros(0, bool)
        places = np.arange(AFTER)
        random = mix(seeds.astype(np.uint64)[:, None] + np.arange(1, AFTER + 3, dtype=np.uint64) * np.uint64(MULTIPLIER))
        random = (random >> np.uint64(40)).astype(np.int64)
        length = self.lengths[random[:, 0] % self.DRAWS]
        source = np.choose(random[:, 1] % 3, (0, length, 1))
        made = self.characters[source[:, None], random[:, 2:] % self.DRAWS]
        tail = np.pad(rows[:, BEFORE:], ((0, 0), (0, 1)))  # a zero byte stands for all beyond the window
        token = _NOT_TOKEN[tail].argmax(axis=1)
        rest = np.minimum(places + (token - length)[:, None], AFTER)
        moved = np.take_along_axis(tail, np.maximum(rest, 0), axis=1)
        return np.concatenate((rows[:, :BEFORE], np.where(places < length[:, None], made, moved)), axis=1), source == 1


def train_detector(findings: DataFrame, recall: float = 0.95, folds: int = 3) -> tuple[ByteNetwork, float] | None:
    """Network and threshold from findings with `context` and `label` (`secret` or others).

    All windows of every different labelled finding are trained on.  The first
    part of the findings gives a common network; from it, ever more parts are
    trained on at once, one in a task, and the mean of their networks is the next
    common one.  In the same way each of `folds` networks is trained without a share
    of the findings, which it scores; the threshold recalls `recall` of the secrets
    among them, and as many of those made up like generated keys.  None without
    secrets or without others.
    """
    different = findings.filter(F.col("label").isNotNull()).select("label", "context").distinct()
    known = stored(different.withColumn("hash", F.xxhash64("context")), "labelled-findings")
    known = known.withColumn("fold", F.pmod(F.shiftright("hash", 40), F.lit(folds)).cast("int"))
    count = F.floor((F.length("context") - BEFORE - AFTER) / STEP) + 1
    sizes = {(r["label"], r["fold"]): r["n"] for r in known.groupBy("label", "fold").agg(F.sum(count).alias("n")).collect()}
    labels = sorted({label for label, _ in sizes})
    if "secret" not in labels or len(labels) < 2:
        return None
    token = F.decode(F.substring("context", BEFORE + 1, AFTER), "ISO-8859-1")
    values = known.filter("label = 'secret'").select("fold", F.regexp_extract(token, _VALUE, 1).alias("value")).filter("value != ''")
    spelled = values.select("fold", F.length("value").alias("length"), F.explode(F.split("value", "")).alias("character"))
    characters = spelled.filter("character != ''").groupBy("fold", "length", F.ascii("character").alias("character")).count().orderBy("fold", "length", "character").collect()
    makers = [SecretMaker([tuple(r)[1:] for r in characters if r["fold"] == i]) for i in range(folds)]

    def made_up(contexts: list[bytes], hashes: np.ndarray, fold: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.frombuffer(b"".join(c[: BEFORE + AFTER] for c in contexts), np.uint8).reshape(-1, BEFORE + AFTER)
        return makers[fold].replace(first, hashes)

    total = sum(sizes.values())
    parts = -(-total // PART_WINDOWS)
    epochs = min(max(PART_WINDOWS // total, 1), 16)  # few findings are gone through repeatedly
    networks = [untrained(labels)] * (folds + 1)  # the last one is trained on all folds

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("context", "ascending"), ("label", "ascending")])
        fold, label, hashes = (table[c].to_numpy() for c in ("fold", "label", "hash"))
        contexts = np.array([*table["context"].to_pylist(), None], object)[:-1]
        rows, first = windows(contexts.tolist())
        counts = np.diff([*first, len(rows)])
        examples = [(rows, np.repeat(label, counts), np.repeat(fold, counts))]
        for i in range(folds):
            others = (fold == i) & (label != "secret")
            made, _ = made_up(contexts[others].tolist(), hashes[others], i)
            examples.append((made, np.full(len(made), "secret"), np.full(len(made), i)))
        rows, label, fold = (np.concatenate(x) for x in zip(*examples, strict=True))
        label = label.astype(str)
        trained = [fit(rows[fold != i], label[fold != i], epochs=epochs, start=network, size=128) for i, network in enumerate(networks)]
        return pa.table({"part": table["part"][:1], "weight": [len(rows)], "networks": [cloudpickle.dumps(trained)]})

    def merged(rows: list[dict]) -> list[ByteNetwork]:
        rows = sorted(rows, key=itemgetter("part"))
        return [mean_network(same, [r["weight"] for r in rows]) for same in zip(*[cloudpickle.loads(r["networks"]) for r in rows], strict=True)]

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.table({"part": [min(r["part"] for r in rows)], "weight": [sum(r["weight"] for r in rows)], "networks": [cloudpickle.dumps(merged(rows))]})

    schema = "part bigint, weight bigint, networks binary"
    placed = known.withColumn("part", F.pmod("hash", F.lit(parts)))
    start, end = 0, 1
    while start < parts:
        learned = placed.filter(F.col("part").between(start, end - 1)).groupBy("part").applyInArrow(learn, schema)
        if end - start > 8:
            learned = learned.groupBy(F.pmod("part", F.lit(math.isqrt(end - start)))).applyInArrow(merge, schema)
        rows = [r.asDict() for r in learned.collect()]  # the root of the number of parts, at most
        networks = merged(rows) if rows else networks
        start, end = end, min(8 * end, parts)

    # A fold is judged if others have findings of both kinds.
    judged = [i for i in range(folds) if len({label == "secret" for label, fold in sizes if fold != i}) == 2]

    def judge(batches):
        for batch in batches:
            fold, label, hashes = (batch[c].to_numpy(zero_copy_only=False) for c in ("fold", "label", "hash"))
            contexts = np.array([*batch["context"].to_pylist(), None], object)[:-1]
            for i in judged:
                others = (fold == i) & (label != "secret")
                made, generated = made_up(contexts[others].tolist(), hashes[others], i)
                alike = contexts[(fold == i) & (label == "secret")].tolist()
                scores = [highest(networks[i], alike)] if alike else []
                scores += [secret_scores(networks[i], made)] if len(made) else []
                if scores:
                    steps = np.floor(np.concatenate(scores) * SCORES).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"generated": np.append(np.zeros(len(alike), bool), generated), "step": steps})

    scores = known.mapInArrow(judge, "generated boolean, step bigint").groupBy("generated", "step").count().orderBy("step").collect()
    thresholds = []
    for kind in (False, True):
        steps, counts = (np.array([r[c] for r in scores if r["generated"] == kind], np.int64) for c in ("step", "count"))
        if len(steps):
            reached = np.cumsum(counts)
            thresholds.append(int(steps[np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")]) / SCORES)
    return networks[-1], min(thresholds, default=0.5)


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `spans` (kind, start, end) of secrets to every document, by start.

    A null or empty text has none.  Tokens the network accepts have the kind
    `token`; they never replace a pattern match.  Repeated rows get equal spans.
    """
    proposed = stored(propose_secrets(docs, text, keep), "secret-candidates")
    detector = proposed.sparkSession.sparkContext.broadcast(train_detector(proposed.select(F.explode("candidates").alias("c")).select("c.*")))
    schema = T.StructType([f for f in proposed.schema.fields if f.name != "candidates"])
    last = len(schema) - 1
    if schema[last].name != "spans":
        raise ValueError("the spans column must come last")

    def score(batches):
        for batch in batches:
            spans, found = batch.column(last).to_pylist(), batch.column(last + 1).to_pylist()
            open_ones = [(i, c) for i, own in enumerate(found) for c in own if c["label"] != "secret"]
            if detector.value and open_ones:
                network, threshold = detector.value
                for at in range(0, len(open_ones), 256):
                    part = open_ones[at : at + 256]
                    for (i, c), p in zip(part, highest(network, [c["context"] for _, c in part]), strict=True):
                        if p >= threshold:
                            spans[i].append({k: c[k] for k in ("kind", "start", "end")})
                for i in {i for i, _ in open_ones}:
                    spans[i].sort(key=lambda s: (s["start"], [*KINDS, LEARNED].index(s["kind"])))
            kept = [batch.column(i) for i in range(last)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(spans, batch.column(last).type)], names=schema.names)

    return proposed.mapInArrow(score, schema)
