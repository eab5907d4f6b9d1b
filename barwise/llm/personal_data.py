"""Personal data: exact patterns, and a span classifier trained by weak supervision.

Spans that match the e-mail, IP address, card and phone patterns are always
reported.  Other number-like or obfuscated spans are candidates.  Several simple
labelers (patterns, a gazetteer, the words around) vote on every candidate and
every pattern match, or abstain.  Nobody labels spans by hand: expectation
maximisation estimates how reliable each labeler is from how they agree over the
whole corpus, and its probabilities train the final classifier, a logistic
regression over the votes and the span's shape.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm.blocks import TextBlock, annotate, stored

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9(](?:[ ().:/-]?[0-9)]){6,}")
_DIGIT = re.compile("[0-9]")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,64}(?: ?[\[(] ?dot ?[\])] ?| ?\. ?)[A-Za-z]{2,24}", re.IGNORECASE | re.ASCII)
#: What every match of `_SPELLED` holds; much faster to search for.
_SPELLED_AT = re.compile(r"[\[(] ?at ?[\])]", re.IGNORECASE | re.ASCII)

#: Words around a span that speak for personal data, and against it.
_PERSONAL = re.compile(r"\b(?:e-?mail|mail|phone|tel|call|mobile|fax|contact|card|visa|account|iban|passport|ssn|address|born|ip)\b", re.IGNORECASE)
_IMPERSONAL = re.compile(r"\b(?:isbn|issn|doi|version|page|pages|vol|figure|table|chapter|year|total|price|order|item|license)\b", re.IGNORECASE)
#: Gazetteer of top-level domains and of calling or area code openings.
_PLACES = re.compile(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$|^\+?\(?(?:1|33|34|44|49)\b|^\(?0[1-9]", re.IGNORECASE)

VOTES = ("pattern", "checksum", "context", "gazetteer", "shape")
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("votes", T.StringType())])


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ so that long runs cost one pass."""
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, low := domain.end()))
        at = text.find("@", max(at + 1, low))
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Exact matches as (kind, start, end), by kind and start.  Positions are code points."""
    small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    spans = [("email", s, e) for s, e in emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m.groups()))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def vote(text: str, kind: str, start: int, end: int) -> str:
    """One character per labeler: + for personal data, - against, 0 abstains."""
    span = text[start:end]
    digits = re.sub(r"[^0-9]", "", span)
    around = text[max(0, start - 40) : start] + " " + text[end : end + 20]
    groups = len(re.findall(r"[0-9]+", span))
    return "".join(
        (
            "+" if kind != OTHER or "at" in span.lower() else "-" if groups == 1 else "0",
            ("+" if luhn(digits) else "-") if len(digits) >= 12 else "0",
            "-" if _IMPERSONAL.search(around) else "+" if _PERSONAL.search(around) else "0",
            "+" if _PLACES.search(span) else "0",
            "+" if 8 <= len(digits) <= 19 and groups > 1 or "@" in span else "-" if digits and groups == 1 and len(digits) < 9 else "0",
        )
    )


def propose_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `spans`: pattern matches and other candidates of each whole text, with the labelers' votes."""

    def propose(block: TextBlock):
        rows = []
        for value in block.strings():
            spans = pattern_spans(value)
            taken = sorted((s, e) for _, s, e in spans)
            loose = [m.span() for p, part in ((_NUMBER, _DIGIT), (_SPELLED, _SPELLED_AT)) if part.search(value) for m in p.finditer(value)]
            spans += [(OTHER, s, e) for s, e in sorted(set(loose)) if not any(s < y and x < e for x, y in taken)]
            rows.append([{"kind": k, "start": s, "end": e, "votes": vote(value, k, s, e)} for k, s, e in spans])
        return [rows]

    return annotate(docs, text, [T.StructField("spans", T.ArrayType(SPAN))], propose, keep)


def estimate_reliability(patterns: dict[str, int], rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns and their counts.

    Returns the votes (patterns, labelers) in -1, 0, 1, the counts, and the
    probability that a span with each pattern is personal data.
    """
    votes = np.array([[{"+": 1, "-": -1}.get(c, 0) for c in p] for p in patterns], dtype=float)
    counts = np.array(list(patterns.values()), dtype=float)
    truth = np.clip(0.5 + 0.4 * np.sign(votes.sum(axis=1)), 0.1, 0.9)  # majority vote
    for _ in range(rounds):
        share = np.clip((truth @ counts + 1) / (counts.sum() + 2), 0.01, 0.99)
        evidence = np.full(len(votes), np.log(share / (1 - share)))
        for v in (-1, 0, 1):
            is_v = votes == v
            yes = (counts * truth) @ is_v + 1
            no = (counts * (1 - truth)) @ is_v + 1
            evidence += is_v @ np.log((yes / (counts @ truth + 3)) / (no / (counts @ (1 - truth) + 3)))
        truth = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return votes, counts, truth


def train_classifier(patterns: dict[str, int], rounds: int = 500) -> np.ndarray:
    """Logistic regression on the estimated probabilities: one weight per labeler and a bias."""
    if not patterns:
        return np.zeros(len(VOTES) + 1)
    votes, counts, truth = estimate_reliability(patterns)
    inputs = np.hstack((votes, np.ones((len(votes), 1))))
    weights, counts = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        predicted = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (counts * (predicted - truth)) + 1e-3 * weights)
    return weights


def classify_spans(proposed: DataFrame) -> DataFrame:
    """Keep all pattern matches and the candidates the trained classifier accepts.

    `proposed` comes from `propose_spans` and should be stored, since it is read
    twice.  Only the counts of the vote patterns (at most 3^5) reach the driver.
    """
    seen = proposed.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().collect()
    weights = train_classifier(dict(sorted((r["votes"], r["count"]) for r in seen)))

    def accepted(span: Column) -> Column:
        value = F.lit(float(weights[-1]))
        for i, w in enumerate(weights[:-1]):
            sign = F.substring(span["votes"], i + 1, 1)
            value += F.when(sign == "+", float(w)).when(sign == "-", float(-w)).otherwise(0.0)
        return (span["kind"] != OTHER) | (value > 0)

    return proposed.withColumn("spans", F.filter("spans", accepted))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `spans` (kind, start, end, votes) of personal data to every document.

    A null or empty text has none.  Spans are ordered by kind, then start;
    repeated rows get equal spans.
    """
    return classify_spans(stored(propose_spans(docs, text, keep), "span-candidates"))
