"""Exact duplicates by a tree of merged digest runs.

Each input partition yields one run: its text digests with the smallest
identifier and the number of rows behind each.  Runs are then merged in
rounds, ``FAN_IN`` neighbouring runs into one, until a single run is left.
The way back down hands every run the winners of the run above it.  A text
that fills a third of the corpus therefore never meets in one task: at each
level a digest has at most ``FAN_IN`` entries to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.tables import SPACE, read_table, stored

FAN_IN = 16
# Texts count as equal when both their SHA-256 and their length agree.
IDENTITY = ["text_sha256", "text_length"]


def normalised_text(text: Column) -> Column:
    """The text with every run of white space replaced by one blank (null: empty).

    Only runs that are not a single blank already are rewritten.
    """
    not_one_blank = rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), not_one_blank, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest identifier stays.  Null texts
    count as empty.  Among rows that repeat both identifier and text, one is
    kept.  A null identifier comes after every other.  Further input columns
    are ignored; an empty table gives an empty result.
    """
    text = normalised_text(F.col(text_col))
    # (null last, identifier, row) orders the rows of a group without ties.
    rows = stored(
        docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                             F.monotonically_increasing_id().alias("row")).alias("member"),
                    text.alias("text"))
        .select("member", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("text_length"),
                F.spark_partition_id().alias("run")),
        "digest-rows")
    winners = _merged(rows)
    return (rows.join(winners, ["run", *IDENTITY])
            .select(F.col("member.id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
                    (F.col("member.row") == F.col("first.row")).alias("kept"), "text_sha256"))


def _merged(rows: DataFrame) -> DataFrame:
    """For every run and digest of ``rows``: the first member and size of its group in the whole table."""
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    levels = [stored(_run(rows, F.min("member"), F.count(F.lit(1))), "digest-run")]
    while n_runs > 1:
        above = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        levels.append(stored(_run(above, F.min("first"), F.sum("group_size")), "digest-run"))
        n_runs = -(-n_runs // FAN_IN)
    winners = levels.pop()
    while levels:
        below = levels.pop().select("run", *IDENTITY).withColumn("above", F.floor(F.col("run") / FAN_IN).cast("int"))
        winners = (below.join(winners.withColumnRenamed("run", "above"), ["above", *IDENTITY])
                   .drop("above"))
    return winners


def _run(entries: DataFrame, first: Column, size: Column) -> DataFrame:
    return (entries.groupBy("run", *IDENTITY).agg(first.alias("first"), size.alias("group_size"))
            .sortWithinPartitions("run", *IDENTITY))


def document_exact_duplicates(spark: SparkSession, table_root: str) -> DataFrame:
    """Exact duplicates, white space aside, among all documents."""
    return exact_duplicates(read_table(spark, table_root, "documents"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns."""
    names = docs.columns
    kept = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256")))
    digest = F.sha2(normalised_text(F.col(text_col)), 256)
    return (docs.withColumn("_sha256", digest)
            .join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_sha256") == F.col("_kept_sha256")))
            .dropDuplicates(["_kept_id", "_kept_sha256"])
            .select(*[F.col(f"`{c}`") for c in names]))


# The same groups by one aggregation; duplicate identifiers aside.
EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
