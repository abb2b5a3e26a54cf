"""Search for benchmark items inside documents.

An item is contained in a document when the document has at least three
quarters of the item's five-word shingles.  Items are short and documents may
be very long, so the similarity of the two whole sets says nothing; what is
compared is an item's MinHash sketch, its few smallest shingle hashes.

Items are partitioned by size, and each partition has the sketch length that
its largest item needs: of any ``n - needed + 1`` shingles at least one is in
every document that has ``needed`` of the ``n``.  The search thus misses no
containing document.  Candidates are then verified by their exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.tables import SPACE, read_table, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75


def shingles(text: Column) -> Column:
    """Distinct hashes of the text's runs of five words, A-Z lower-cased.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(F.regexp_replace(lowered, f"^{SPACE}+|{SPACE}+$", ""), f"{SPACE}+")

    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    has_words = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # The one-element transform names the word list, so that it is split once.
    return F.when(has_words, F.array_distinct(F.flatten(F.transform(F.array(words), of)))).otherwise(
        F.array().cast("array<bigint>"))


def item_sketches(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per item: ``item_id, size_class, n_shingles, n_needed, shingles, sketch``; items without words drop out."""
    n = F.size("shingles")
    size_class = F.ceil(F.log2(n)).cast("int")
    # No item of the class has more than 2^class shingles to spare a quarter of.
    length = F.floor(F.pow(F.lit(2.0), F.col("size_class")) * (1 - MIN_CONTAINMENT)).cast("int") + 1
    return (items.select(F.col(id_col).alias("item_id"), F.sort_array(shingles(F.col(text_col))).alias("shingles"))
            .where(n > 0)
            .withColumn("size_class", size_class)
            .withColumn("n_shingles", n)
            .withColumn("n_needed", F.ceil(n * MIN_CONTAINMENT).cast("int"))
            .withColumn("sketch", F.slice("shingles", 1, length)))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item it contains: ``doc_id, item_id, item_shingles, shared_shingles, containment``.

    Null texts count as empty and contain nothing.  An item of fewer than five
    words is contained only in a document that consists of it.  Rows that
    repeat an identifier are one document with all their texts; items likewise
    are told apart by identifier and text.  Further columns are ignored.
    """
    found = stored(item_sketches(items.dropDuplicates([item_id_col, item_text_col]), item_id_col, item_text_col)
                   .withColumn("item_key", F.monotonically_increasing_id()), "item-sketches")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketched = found.select("item_key", "size_class", "n_needed", F.explode("sketch").alias("shingle"))
    hashed = docs.select("doc_id", shingles(F.col("text")).alias("all"))
    # A document smaller than what an item needs cannot contain it.
    candidates = stored(
        hashed.select("doc_id", F.size("all").alias("n_doc"), F.explode("all").alias("shingle"))
        .join(sketched, "shingle").where("n_doc >= n_needed")
        .select("doc_id", "item_key").distinct(), "containment-candidates")
    suspects = docs.join(candidates.select(F.col("doc_id").alias("suspect")).distinct(),
                         F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    exact = found.select("item_key", F.explode("shingles").alias("shingle"))
    shared = (suspects.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
              .join(exact, "shingle")
              .groupBy("doc_id", "item_key").agg(F.countDistinct("shingle").cast("int").alias("shared_shingles")))
    return (shared.join(found.select("item_key", "item_id", "n_shingles", "n_needed"), "item_key")
            .where("shared_shingles >= n_needed")
            .select("doc_id", "item_id", F.col("n_shingles").alias("item_shingles"), "shared_shingles",
                    (F.col("shared_shingles") / F.col("n_shingles")).alias("containment")))


def benchmark_leaks(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(read_table(spark, table_root, "documents"), read_table(spark, table_root, "benchmark"))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain none of the items, with all their columns."""
    leaked = contained_items(docs, items, id_col, text_col).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col(id_col).eqNullSafe(F.col("_leaked")), "left_anti")
