"""Toxicity scores from a small gated recurrent network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.gated_network import GatedNetwork
from citybeat.llm.tables import read_table

# One document in five is held out, chosen by its identifier.
HELD_OUT_OF = 5
# The network learns from at most this many documents of each label.
LABELLED_ROWS = 1500


def is_held_out(doc_id: Column, out_of: int = HELD_OUT_OF) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % out_of == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_ROWS) -> GatedNetwork:
    """A network fitted to a bounded sample of the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels are left out).
    """
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    sample = None
    for label in sorted(counts):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        sample = part if sample is None else sample.union(part)
    if sample is None:
        return GatedNetwork().fit([], [], 0.5)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
            .orderBy("doc_id", "text").collect())
    base_rate = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return GatedNetwork().fit([r["text"] for r in rows], [r["toxic"] for r in rows], base_rate)


def toxicity_score(network: GatedNetwork, text: Column) -> Column:
    """Score from 0 to 1 of whole texts; null counts as empty."""
    session = SparkSession.active()
    shared = session.sparkContext.broadcast(network.p)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = GatedNetwork()
        model.p = shared.value
        for texts in batches:
            log_odds = np.fromiter(model.logits("" if t is None else t for t in texts), np.float64, len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(log_odds, -500, 500))))
    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    The highest-scoring window of a text decides.  Null and empty texts get the
    score of a text without words.  A null identifier is never held out.
    Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return (docs.withColumn("score", toxicity_score(train(docs, labels), F.col("text")))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, table_root: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_documents(read_table(spark, table_root, "documents"), read_table(spark, table_root, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    score = toxicity_score(train(docs, labels), F.col("text"))
    return docs.where(F.coalesce(score < 0.5, F.lit(True)))
