"""Token counts with a cache of digests.

Counts are stored under the digest of a text's normalised content and the
digest of the tokenizer that made them.  A run looks its texts up, encodes
each distinct missing one once and appends the new counts.  Running again over
a grown corpus, or over the copies within one, costs digests and joins only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.tables import SPACE, read_table
from citybeat.session import new_output_dir

CACHE_SCHEMA = "content_sha256 binary, tokenizer_sha256 string, n_tokens bigint"
CONTEXT_LIMIT = 2048
REMEMBERED_WORDS = 1 << 19
REMEMBERED_WORD_BYTES = 64


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = CONTEXT_LIMIT, words_apart: bool = False) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a ``tokenizers`` definition (.json) or a
    ``sentencepiece`` model (.model); ``cache`` the folder of stored counts, on
    shared storage, which is created when absent.  No begin, end or padding
    tokens are counted.  Null texts count as empty, with no tokens.

    ``words_apart`` says that the tokenizer drops white space and never looks
    beyond it.  Texts that differ only in white space then share a digest, and
    repeated words are encoded once per task.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        definition = f.read()
    version = hashlib.sha256(definition).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+", " ") if words_apart else text
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.unhex(F.sha2(content, 256)).alias("content_sha256"))
    distinct = docs.groupBy("content_sha256").agg(F.first("text").alias("text"))
    if _exists(spark, cache):
        known = _cached(spark, cache, version).select("content_sha256")
        distinct = distinct.join(known, "content_sha256", "left_anti")
    _encoded(distinct, definition, tokenizer.endswith(".model"), words_apart).select(
        "content_sha256", F.lit(version).alias("tokenizer_sha256"), "n_tokens").write.mode("append").parquet(cache)
    return (docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "content_sha256")
            .join(_cached(spark, cache, version), "content_sha256", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer; runs at the same time may have stored a digest twice."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_sha256") == version)
            .groupBy("content_sha256").agg(F.first("n_tokens").alias("n_tokens")))


def _encoded(texts: DataFrame, definition: bytes, is_sentencepiece: bool, words_apart: bool) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, is_sentencepiece)
        if words_apart:
            count = _by_word(count)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             names=["content_sha256", "n_tokens"])
    return texts.select("content_sha256", "text").mapInArrow(run, "content_sha256 binary, n_tokens bigint")


def _counter(definition: bytes, is_sentencepiece: bool) -> Callable[[str], int]:
    if is_sentencepiece:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=definition)
        return lambda text: len(model.encode(text))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def _by_word(count: Callable[[str], int]) -> Callable[[str], int]:
    """Count a text as the sum over its words, remembering short ones."""
    known: dict[bytes, int] = {}

    def of_word(word: bytes) -> int:
        n = known.get(word)
        if n is None:
            n = count(word.decode())
            if len(word) <= REMEMBERED_WORD_BYTES:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = n
        return n
    # bytes.split() without arguments splits at exactly the six ASCII white-space characters.
    return lambda text: sum(map(of_word, text.encode().split()))


def document_token_counts(spark: SparkSession, table_root: str, cache: str | None = None) -> DataFrame:
    """Tokens of all documents under the lower-casing 49k word vocabulary."""
    return token_counts(read_table(spark, table_root, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                        cache or new_output_dir(spark, "token-counts"), words_apart=True)
