"""Prepare a corpus for training: filter, deduplicate, decontaminate, scan and mix.

Each stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps; its result is written as Parquet and read back for the next stage.

    spark-submit corpus_pipeline.py TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import stages
from barwise.llm.blocks import stored

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("secret_scan", stages.drop_documents_with_secrets),
    ("source_mix", stages.mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
