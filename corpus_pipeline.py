"""From raw documents to token counts: the corpus pipeline.

Toxic documents, exact copies, near copies and documents that hold benchmark
items are taken out in turn; what is left is encoded.  Each stage works on what
the one before it has written.

    spark-submit corpus_pipeline.py TABLE_ROOT OUT
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citybeat.llm import bpe, decontamination, exact_dedup, shingle_join, toxicity
from citybeat.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents that are not predicted to be toxic; learnt from the ``labels`` table."""
    return toxicity.without_toxic(docs, read_table(spark, table_root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Of texts that are equal but for white space, the one with the smallest identifier."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest identifier."""
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontamination.without_items(docs, read_table(spark, table_root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return bpe.bpe_round_trip(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, table_root: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = read_table(spark, table_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
