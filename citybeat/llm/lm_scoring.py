"""Language-model scores of documents.

Two models learn from the documents that are not held out: a byte-level model by
prediction by partial matching, whose log probability is the score, and word
frequencies, which give a base score to compare with.

Counts are gathered by chunks of documents as packed arrays and summed by
context (bytes) or word hash.  Log probabilities and word counts go back to the
chunks that asked for them, so neither the model nor a vocabulary is ever held
in one place.  Only contexts of up to two bytes, whose number has a bound, are
sent to all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.arrays import pack, unpack
from citybeat.llm.byte_model import ORDER, ByteModel, levels_down, pieces, scores, suffixes
from citybeat.llm.tables import read_table, stored

HELD_OUT_OF = 10
# Contexts are dealt by their last bytes, so that each task has all longer ones.
DEALT_BY = 3
CHUNK_BYTES = 1 << 24
SMOOTHING = 0.1
PARTS = "kind string, chunk string, bucket int, arrays binary"
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def lm_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    One document in ten is held out, by its identifier; a null one never is.
    ``score`` is the log10 probability of the whole text and its end.  For the
    base score, A-Z are lower-cased and tokens are the words between ASCII
    white space, then one end.  Null texts count as empty.  Further columns are
    ignored.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_OUT_OF == 0, F.lit(False))
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), held_out.alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(docs.mapInArrow(lambda batches: _read(batches, buckets), PARTS), "text-chunks")
    counts = stored(parts.where("kind = 'words'").groupBy("bucket").applyInArrow(
        _count_words, PARTS + ", tokens bigint, types bigint"), "word-counts")
    total = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    strings = parts.where("kind = 'strings'").groupBy("bucket")
    short = docs.sparkSession.sparkContext.broadcast(
        _short_contexts(r["arrays"] for r in strings.applyInArrow(_shortened, "arrays binary").collect()))
    logs = strings.applyInArrow(lambda table: _string_logs(table, short.value), PARTS)
    return (parts.where("kind = 'texts'").union(counts.select(*parts.columns)).union(logs).groupBy("chunk")
            .applyInArrow(lambda table: _score_chunk(table, *total), SCORES))


def _read(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each chunk of documents: the texts, and the distinct words and byte strings by bucket."""
    for i, docs in enumerate(_chunks(batches)):
        chunk = f"{TaskContext.get().partitionId()}-{i}"
        yield _part("texts", chunk, None, pack(**docs))
        for bucket, arrays in enumerate(_words_by_bucket(docs, buckets)):
            yield _part("words", chunk, bucket, arrays)
        for bucket, arrays in enumerate(_strings_by_bucket(docs, buckets)):
            yield _part("strings", chunk, bucket, arrays)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The rows of Arrow batches, regrouped by the bytes of their texts."""
    columns = ("doc_id", "held_out", "text")
    chunk, total = {c: [] for c in columns}, 0
    for batch in batches:
        for row in zip(*(batch.column(batch.schema.get_field_index(c)) for c in columns)):
            for column, value in zip(columns, row):
                chunk[column].append(value.as_py())
            total += len(chunk["text"][-1])
            if total >= CHUNK_BYTES:
                yield chunk
                chunk, total = {c: [] for c in columns}, 0
    if chunk["text"]:
        yield chunk


def _part(kind: str, chunk: str, bucket: int | None, arrays: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([chunk]), pa.array([bucket], pa.int32()),
                                       pa.array([arrays], pa.binary())], names=["kind", "chunk", "bucket", "arrays"])


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """For each bucket, where its keys are."""
    bucket = _spread(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return (order[i:j] for i, j in zip(edges, edges[1:]))


def _spread(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


# -- the byte model ----------------------------------------------------------

def _strings_by_bucket(docs: dict[str, list], buckets: int) -> Iterator[bytes]:
    """A chunk's byte strings by their context's end, with their counts in training texts."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for held_out in (False, True):
        for _, _, packed in pieces([t for t, held in zip(docs["text"], docs["held_out"]) if held == held_out]):
            new, n = np.unique(packed, return_counts=True)
            grams, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n * (not held_out)]), len(grams)).astype(np.int64)
    for at in _dealt(suffixes(grams >> np.uint64(8), DEALT_BY), buckets):
        yield pack(steps=np.diff(grams[at], prepend=np.uint64(0)), counts=counts[at].astype(np.uint32))


def _summed(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """One bucket's strings: those of each chunk, and all distinct ones of training texts with their counts."""
    parts = [unpack(a.as_py()) for a in table["arrays"]]
    asked = [np.cumsum(p["steps"], dtype=np.uint64) for p in parts]
    grams, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate([p["counts"] for p in parts]), len(grams)).astype(np.int64)
    return asked, grams[counts > 0], counts[counts > 0]


def _shortened(table: pa.Table) -> pa.Table:
    """The strings one byte shorter than those dealt out, and after how many of this bucket's contexts each was seen."""
    _, grams, _ = _summed(table)
    short, counts = np.unique(suffixes(np.unique(suffixes(grams, DEALT_BY + 1)), DEALT_BY), return_counts=True)
    return pa.table({"arrays": pa.array([pack(strings=short.astype(np.uint32), counts=counts.astype(np.uint16))], pa.binary())})


def _short_contexts(buckets: Iterable[bytes]) -> ByteModel:
    """The orders below those dealt out."""
    counts = np.zeros(1 << 8 * DEALT_BY, np.int64)
    for arrays in buckets:
        part = unpack(bytes(arrays))
        counts[part["strings"]] += part["counts"]
    grams = np.flatnonzero(counts)
    return ByteModel(levels_down(grams.astype(np.uint64), counts[grams], DEALT_BY - 1, 0))


def _string_logs(table: pa.Table, short: ByteModel) -> pa.Table:
    """The log probabilities of each chunk's strings of one bucket, which has all longer contexts they need."""
    asked, grams, counts = _summed(table)
    model = ByteModel(levels_down(grams, counts, ORDER, DEALT_BY), short)
    answers = [pack(steps=np.diff(a, prepend=np.uint64(0)), logs=model.log10(a).astype(np.float32)) for a in asked]
    return pa.table({"kind": ["logs"] * len(asked), "chunk": table["chunk"], "bucket": table["bucket"],
                     "arrays": pa.array(answers, pa.binary())})


# -- word frequencies --------------------------------------------------------

def _tokens(texts: list[bytes]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """The distinct words in order of appearance, the number of each token's word, and the tokens of each text."""
    ids = defaultdict()
    ids.default_factory = ids.__len__
    tokens = []
    for text in texts:
        # A lone line feed cannot be a word, so it stands for the end of a text.
        found = text.lower().split() + [b"\n"]
        tokens.append(np.fromiter(map(ids.__getitem__, found), np.uint32, len(found)))
    return ids, np.concatenate(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))


def _words_by_bucket(docs: dict[str, list], buckets: int) -> Iterator[bytes]:
    """A chunk's distinct words by hash, with their counts in training texts."""
    ids, tokens, lengths = _tokens(docs["text"])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))
    counts = np.bincount(tokens[np.repeat(~np.array(docs["held_out"]), lengths)], minlength=len(ids))
    for at in _dealt(hashes, buckets):
        yield pack(word=at.astype(np.uint32), hash=hashes[at], count=counts[at])


def _count_words(table: pa.Table) -> pa.Table:
    """How often each chunk's words of one bucket occur in all training texts."""
    parts = [unpack(a.as_py()) for a in table["arrays"]]
    distinct, at = np.unique(np.concatenate([p["hash"] for p in parts]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([p["count"] for p in parts]), len(distinct)).astype(np.int64)
    edges = np.cumsum([0] + [len(p["hash"]) for p in parts])
    answers = [pack(word=p["word"], count=counts[at[i:j]]) for p, i, j in zip(parts, edges, edges[1:])]
    first = np.arange(len(parts)) == 0
    return pa.table({"kind": ["counts"] * len(parts), "chunk": table["chunk"], "bucket": table["bucket"],
                     "arrays": pa.array(answers, pa.binary()), "tokens": first * counts.sum(),
                     "types": first * np.count_nonzero(counts)})


# -- scores ------------------------------------------------------------------

def _score_chunk(table: pa.Table, n: int, types: int) -> pa.Table:
    parts = {"texts": [], "counts": [], "logs": []}
    for kind, arrays in zip(table["kind"], table["arrays"]):
        parts[kind.as_py()].append(unpack(arrays.as_py()))
    docs, = parts["texts"]
    grams = np.concatenate([np.cumsum(p["steps"], dtype=np.uint64) for p in parts["logs"]])
    order = np.argsort(grams)
    grams, string_logs = grams[order], np.concatenate([p["logs"] for p in parts["logs"]])[order].astype(np.float64)
    score = scores(docs["text"], lambda packed: string_logs[np.searchsorted(grams, packed)])
    ids, tokens, lengths = _tokens(docs["text"])
    counts = np.zeros(len(ids), np.int64)
    for p in parts["counts"]:
        counts[p["word"]] = p["count"]
    starts = np.cumsum(lengths) - lengths
    word_logs = np.log10((counts + SMOOTHING) / (n + SMOOTHING * (types + 1)))
    return pa.table({
        "doc_id": pa.array(docs["doc_id"], pa.int64()), "held_out": pa.array(docs["held_out"], pa.bool_()),
        "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
        "train_tokens": np.full(len(starts), n, np.int64),
        "base_score": np.add.reduceat(word_logs[tokens], starts), "score": score})


def document_lm_scores(spark: SparkSession, table_root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return lm_scores(read_table(spark, table_root, "documents"))
