"""Jobs over the corpus tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import decontamination, host_rules, language, licenses, mixing, near_duplicates, secrets, simhash, token_alignment, url_filter, warc
from barwise.llm import personal_data as pii
from barwise.llm.blocks import stored
from barwise.sources.store import fresh_dir


URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: The first templates are license names that are counted word for word.
LICENSE_NAMES = 3


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    `held_out` marks the fifth (by CRC-32 of the id) that training never sees,
    so accuracy can be measured on it.
    """
    docs = documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URL alone."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measurements of every document and whether it and its host pass the rules."""
    measured = host_rules.measure_documents(documents(spark, tables_dir)).select("doc_id", "source", *host_rules.MEASURES)
    return host_rules.judge_documents(stored(measured, "measured")).drop("source")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the training mix.

    The mix holds one and a half times all words.  Sources weigh 5, 2 and 1 in
    turn, and none is used more than twice.
    """
    docs = documents(spark, tables_dir)
    rows = stored(docs.select("doc_id", "source", mixing.word_count().alias("size"), mixing.position("doc_id", "text").alias("position")), "mix-rows")
    chosen = mixing.choose(rows, mixing.plan_mix(rows))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def span_digest(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_columns(kinds: tuple[str, ...]) -> list[Column]:
    """Counts by kind, the SHA-256 of the pattern matches, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    exact = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return [*counts, F.sha2(span_digest(exact).cast("binary"), 256).alias("base_sha256"), span_digest(F.col("spans")).alias("spans")]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, and other personal numbers."""
    found = pii.find_personal_data(documents(spark, tables_dir), keep=["doc_id"])
    return found.select("doc_id", *span_columns(pii.KINDS))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secret tokens."""
    found = secrets.find_secrets(documents(spark, tables_dir), keep=["doc_id"])
    return found.select("doc_id", *span_columns(secrets.KINDS))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses every document names or quotes, and where the short license names stand."""
    found = licenses.find_licenses(documents(spark, tables_dir), keep=["doc_id"])
    label = F.array(*[F.lit(name) for name, _ in licenses.TEMPLATES])
    named = F.filter("matches", lambda m: m["exact"] & (m["template"] < LICENSE_NAMES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(label, m["template"])))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    warc.register(spark)
    path = fresh_dir(spark, "warc")
    warc.page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")).write.format("warc").mode("append").save(path)
    page = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, with the item and how much of it aligns."""
    return decontamination.find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(documents(spark, tables_dir), size=3, percent=85)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four-word shingles differ in at most four bits."""
    grouped = simhash.group_by_fingerprint(documents(spark, tables_dir), size=4)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document.

    The tokenizers' files are read from `tokenizer_dir`, or else the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
