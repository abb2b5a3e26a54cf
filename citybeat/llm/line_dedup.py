"""Removal of repeated passages of lines.

Every three consecutive lines of a document form a window.  A window that
occurred before, in an earlier document or further up in the same one, is
repeated; the lines that repeated windows cover are removed.  Single common
lines, such as a lone "Yes.", stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citybeat.llm.tables import read_table

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_lines, n_removed, removed_spans, text``.

    ``removed_spans`` lists the removed runs of lines as (first, last),
    counted from 0 and in order; ``text`` is what is left.  The first
    occurrence is the one with the smallest identifier (null first), then the
    smallest line number.  Documents of fewer than three lines and null texts
    (counted as empty) lose nothing.  Rows that repeat identifier and text are
    one document and get the same result.  Further columns are ignored.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), body.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    lines = F.split("text", "\n")
    starts = F.when(F.size("lines") >= WINDOW_LINES,
                    F.sequence(F.lit(1), F.greatest(F.size("lines") - WINDOW_LINES + 1, F.lit(1))))
    digests = F.transform(starts, lambda i: F.unhex(F.md5(F.array_join(F.slice("lines", i, WINDOW_LINES), "\n"))))
    windows = (docs.withColumn("lines", lines)
               .select("doc_id", "text_hash", F.posexplode(digests).alias("line", "digest"))
               .select("digest", F.struct("doc_id", "text_hash", "line").alias("place")))
    # One document may stand for several equal rows, so occurrences are distinct places.
    first = (windows.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first < last").drop("last"))
    repeats = windows.join(first, "digest").where("place > first").select("place.*").distinct()
    spans = _merged_spans(repeats)
    same = docs["doc_id"].eqNullSafe(spans["span_doc"]) & (docs["text_hash"] == spans["span_hash"])
    return (docs.join(spans, same, "left")
            .withColumn("lines", lines)
            .withColumn("removed_spans", F.coalesce("spans", F.expr("array()").cast("array<struct<first:int,last:int>>")))
            .withColumn("n_removed", F.aggregate("removed_spans", F.lit(0),
                                                 lambda n, s: n + s["last"] - s["first"] + 1))
            .select("doc_id", F.size("lines").alias("n_lines"), "n_removed", "removed_spans",
                    F.when(F.col("n_removed") == 0, F.col("text")).otherwise(_left_over()).alias("text")))


def _merged_spans(repeats: DataFrame) -> DataFrame:
    """Per document, the runs of lines that its repeated windows cover."""
    by_line = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    starts_run = F.coalesce(F.col("line") - F.lag("line").over(by_line) > WINDOW_LINES, F.lit(True))
    return (repeats.withColumn("starts_run", starts_run.cast("int"))
            .withColumn("run", F.sum("starts_run").over(by_line))
            .groupBy("doc_id", "text_hash", "run")
            .agg(F.min("line").alias("first"), (F.max("line") + WINDOW_LINES - 1).alias("last"))
            .groupBy(F.col("doc_id").alias("span_doc"), F.col("text_hash").alias("span_hash"))
            .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))


def _left_over():
    """The lines before, between and after the removed spans, joined again."""
    def part(i):
        start = F.when(i == 0, 0).otherwise(F.get("removed_spans", i - 1)["last"] + 1)
        end = F.coalesce(F.get("removed_spans", i)["first"], F.size("lines"))
        return F.slice("lines", start + 1, end - start)
    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed_spans")), part)), "\n")


def document_line_dedup(spark: SparkSession, table_root: str) -> DataFrame:
    """All documents without the passages of three or more lines that occurred before."""
    return repeated_lines(read_table(spark, table_root, "documents"))
