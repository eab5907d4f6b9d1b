"""Pipeline stages: functions of (spark, docs, tables_dir) that return the documents to go on with.

`docs` has doc_id, text and source and may have other columns of any name; they
are passed on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import decontamination, host_rules, mixing, near_duplicates, secrets
from barwise.llm.blocks import stored

ROW = "__row"


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document as one struct `doc`, beside the columns an operator reads."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """A key that is never null; rows with equal id and text share it."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or whose host fails them too often."""
    measured = host_rules.measure_documents(packed(docs, "text", "source")).drop("text")
    return host_rules.judge_documents(stored(measured, "measured")).filter("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    keyed = with_row_key(docs)
    kept = near_duplicates.group_near_duplicates(keyed, key=ROW).filter("kept").select(ROW)
    return keyed.join(kept, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    keyed = with_row_key(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return keyed.join(decontamination.find_leaks(keyed, benchmark, key=ROW), ROW, "left_anti").drop(ROW)


def drop_documents_with_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which the scan finds a password, key or token."""
    return secrets.find_secrets(packed(docs, "text"), keep=["doc"]).filter(F.size("spans") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the mix; the column `copies` tells how often a document is used."""
    sized = packed(docs, "source", mixing.word_count().alias("size"), mixing.position("doc_id", "text").alias("position"))
    plan = mixing.plan_mix(stored(sized.drop("doc"), "mix-rows"))
    return mixing.choose(sized, plan).filter("copies > 0").select("doc.*", *([] if "copies" in docs.columns else ["copies"]))
