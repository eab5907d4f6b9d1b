"""Quality rules whose failures are judged by host.

Each document is measured and tested against a few text rules.  Failures are
then counted by host, and each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves, so that a host
with three documents is not condemned by two of them.  Hosts above a limit lose
all their documents.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.blocks import stored

#: Up to so many rejected hosts are sent to all tasks (about a megabyte of names).
BROADCAST_HOSTS = 10_000
SPACES = r"[ \t-\r]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, also where `use` loops over an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside windows of `window` words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(order: Column) -> Column:
            twice = F.filter(order, lambda x, j: F.coalesce(x["h"] == F.get(order, j + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(order, j - 1)["h"], F.lit(False)))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + k for k in range(window)])))))

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, places)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) > window, let(hashes, covered)).otherwise(0)


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts the rules use.

    A null text counts as empty, and all its counts are 0.  Columns of the same
    names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return docs.withColumns(
        {
            "__counts": let(F.array_remove(F.split(value, SPACES), ""), counts),
            "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(lines, repeated_lines).cast("long"),
        }
    ).withColumns({c: F.col(f"__counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("__counts")


def base_failure(min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def any_failure() -> Column:
    """What counts against a host: a base failure, or many symbols, repeated lines or odd word lengths."""
    mean_length = F.try_divide(F.col("word_chars"), F.col("n_words"))
    return (
        base_failure()
        | (F.col("n_symbols") > 0.5 * F.col("n_words"))
        | (F.col("n_dup_lines") * 20 > F.col("n_words"))
        | ~F.coalesce(mean_length.between(2, 15), F.lit(False))
    )


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior is the beta distribution with the mean and variance of the hosts'
    own rates.  Rows without a host form no host.
    """
    hosts = measured.filter(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("documents"), F.count_if(any_failure()).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()
    mean, spread = fit["mean"] or 0.0, fit["spread"] or 0.0
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4) if spread > 0 else 100.0
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_documents(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Add `base_failed` and `kept` to measured documents.

    `kept` is false for a base failure and for every document of a host whose
    shrunk failure rate is above `max_rate`.  Rejected hosts are counted and sent
    to all tasks, so the documents of a large host stay where they are; only above
    `BROADCAST_HOSTS` are documents shuffled by host.  `measured` is read twice and
    should be a stored table.
    """
    rejected = host_rates(measured, host).filter(F.col("failure_rate") > max_rate).select(F.col(host).alias("__host"), F.lit(True).alias("__bad"))
    rejected = stored(rejected, "rejected-hosts")
    if rejected.count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    return (
        measured.join(rejected, F.col(host) == F.col("__host"), "left")
        .withColumn("base_failed", base_failure())
        .withColumn("kept", ~F.col("base_failed") & F.col("__bad").isNull())
        .drop("__host", "__bad")
    )
