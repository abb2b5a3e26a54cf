"""Removal of every byte that lies in a string of 200 bytes occurring more than once.

Sorting all suffixes of a corpus would move each byte 200 times, so the suffixes
to sort are found first.  Every 200-byte string has an anchor: of its 48-byte
parts, the first with the lowest hash.  Equal strings have equal anchors at the
same place, and neighbouring strings mostly share theirs.  The strings with one
anchor form a block.

1. Blocks whose anchor occurs nowhere else hold no repeated string.  Anchors are
   compared by hash, in packed arrays; this leaves most of a corpus out.
2. Blocks that occur twice as a whole hold nothing else.
3. Only blocks with an anchor in common but different surroundings are sorted:
   sampled splitters deal them by their anchors, and each bucket is worked off in
   pieces of bounded size, cut between different anchors.  A piece sorts its
   suffixes by multikey quicksort, eight bytes at a time, until 200 bytes are
   equal or differ.  Equal anchors always meet in one piece, so no comparison
   crosses its boundary.  Where very many blocks share an anchor, their strings
   are dealt by the 182 bytes or more that strings of nearly the same place have
   around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.arrays import pack, unpack
from citybeat.llm.tables import read_table, stored

STRING = 200
ANCHOR = 48
SPREAD = STRING - ANCHOR + 1  # anchors to choose from in one string
PART = 1 << 20  # bytes worked on at a time
_POSITION = np.uint64((1 << 21) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

CHUNK = 1 << 25
PIECE = 1 << 24  # bytes of blocks sorted together, unless one anchor has more
COMMON = 10_000  # an anchor with more different blocks than this is dealt by its surroundings
BAND = 19  # places of an anchor in its string that are then dealt together
PLACES = "doc bigint, anchor bigint, block bigint, start bigint, n int, lead int"


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts count as UTF-8 bytes, null as none.  A byte is removed when a 200-byte
    string that covers it also starts anywhere else in the corpus, the same
    text included; strings never reach across texts.  ``n_spans`` counts the
    removed runs and ``kept_sha256`` is the digest of what is left.  Rows that
    repeat a text repeat all its strings.  Further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(id_col, text).alias("doc"),
                       text.cast("binary").alias("text"))
    places = stored(shared_anchors(docs.select("doc", "text")), "shared-anchors")
    repeated = _repeated(places, docs)
    spans = (places.join(repeated, ["anchor", "block"])
             .select("doc", F.struct((F.col("start") + F.col("first")).alias("start"),
                                     (F.col("start") + F.col("last") + STRING).alias("end")).alias("span"))
             .groupBy("doc").agg(F.collect_set("span").alias("spans")))
    return docs.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _repeated(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``anchor, block, first, last``: the runs of repeated strings within each block, as offsets."""
    blocks = stored(places.groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "n", "lead")).alias("place")), "distinct-blocks")
    whole = blocks.where("copies > 1").select("anchor", "block", F.lit(0).alias("first"), (F.col("place.n") - 1).alias("last"))
    mixed = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("alike")).where("alike > 1")
    wanted = (blocks.join(mixed, "anchor").groupBy("place.doc")
              .agg(F.collect_list(F.struct("anchor", "block", "alike", "copies", "place.start", "place.n", "place.lead")).alias("blocks")))
    # Blocks known to be repeated as a whole come along for the others to be compared with.
    # (The same columns as in the final join, so that texts are shuffled once for both.)
    partly = (docs.join(wanted, "doc").select("doc_id", "text", "blocks")
              .mapInArrow(_texts_of_blocks, "shared binary, anchor bigint, block bigint, whole boolean, first int, n int, lead int, text binary")
              .repartitionByRange("shared").sortWithinPartitions("shared").mapInArrow(_sorted, "anchor bigint, block bigint, first int, last int"))
    return whole.union(partly)


# -- anchors -----------------------------------------------------------------

def shared_anchors(docs: DataFrame) -> DataFrame:
    """All blocks whose anchor occurs in another place too."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = "chunk string, bucket int, arrays binary"
    parts = stored(docs.mapInArrow(lambda batches: _chunks(batches, buckets), cells), "anchors")
    answers = parts.where("bucket >= 0").groupBy("bucket").applyInArrow(_seen_twice, cells)
    return parts.where("bucket < 0").union(answers).groupBy("chunk").applyInArrow(_shared_places, PLACES)


def _chunks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each chunk of texts, a cell with its blocks and one per bucket with its distinct anchors."""
    task, found, size, n = TaskContext.get().partitionId(), [], 0, 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = np.frombuffer(text.as_py(), np.uint8)
            size += len(data)
            for at in range(0, len(data) - STRING + 1, PART):
                anchor, block, start, count, lead = anchored(data[at:at + PART + STRING - 1])
                found.append((np.full(len(count), doc), anchor, block, start + at, count.astype(np.uint8), lead.astype(np.uint8)))
            if size >= CHUNK and found:
                yield _chunk(f"{task}-{n}", found, buckets)
                found, size, n = [], 0, n + 1
    if found:
        yield _chunk(f"{task}-{n}", found, buckets)


def _chunk(name: str, found: list[tuple], buckets: int) -> pa.RecordBatch:
    doc, anchor, block, start, count, lead = map(np.concatenate, zip(*found))
    # Anchors are the lowest hashes of their strings, so they are mixed again to spread over all buckets.
    anchor = (anchor ^ anchor >> np.uint64(32)) * _BASE
    anchor ^= anchor >> np.uint64(29)
    distinct, times = np.unique(anchor, return_counts=True)
    # Buckets are ranges of the upper half; the lower half is compared.  A chance match is sorted out later.
    edges = np.searchsorted(distinct >> np.uint64(32), [-(-(b << 32) // buckets) for b in range(buckets + 1)])
    cells = [pack(doc=doc, anchor=anchor, block=block, start=start, n=count, lead=lead)]
    cells += [pack(anchor=distinct[i:j].astype(np.uint32), again=times[i:j] > 1) for i, j in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(range(-1, buckets), pa.int32()),
                                       pa.array(cells, pa.binary())], names=["chunk", "bucket", "arrays"])


def _seen_twice(table: pa.Table) -> pa.Table:
    """Which anchors of one bucket occur twice, in the order in which each chunk sent them."""
    parts = [unpack(a.as_py()) for a in table["arrays"]]
    every = np.sort(np.concatenate([a for p in parts for a in (p["anchor"], p["anchor"][p["again"]])]))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    answers = [pack(shared=np.isin(p["anchor"], shared, kind="sort")) for p in parts]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "arrays": pa.array(answers, pa.binary())})


def _shared_places(table: pa.Table) -> pa.Table:
    cells = {bucket: unpack(arrays) for bucket, arrays in zip(table["bucket"].to_pylist(), table["arrays"].to_pylist())}
    places = cells.pop(-1)
    shared = np.concatenate([cells[b]["shared"] for b in sorted(cells)])
    keep = shared[np.unique(places["anchor"], return_inverse=True)[1]]
    kept = {name: values[keep] for name, values in places.items()}
    return pa.table({"doc": kept["doc"], "anchor": kept["anchor"].view(np.int64), "block": kept["block"].view(np.int64),
                     "start": kept["start"], "n": kept["n"].astype(np.int32), "lead": kept["lead"].astype(np.int32)})


def anchored(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of a text: anchor hash, block hash, first string, number of strings, and the anchor's offset."""
    n = len(data) - STRING + 1
    powers = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0][:len(data)], out=sums[1:])
    parts = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers[1][:len(data) - ANCHOR + 1]
    parts = (parts ^ parts >> np.uint64(31)) * _BASE
    parts ^= parts >> np.uint64(29)
    # The lowest hash with the place in its last bits: of equal ones, the first wins.
    low = _lowest(parts & ~_POSITION | np.arange(len(parts), dtype=np.uint64), n)
    place = (low & _POSITION).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(start, n))
    whole = (sums[start + count + STRING - 1] - sums[start]) * powers[1][start]
    lead = place[start] - start
    whole = (whole ^ whole >> np.uint64(32)) * _BASE + (lead * 256 + count).astype(np.uint64)
    return parts[place[start]], whole, start, count, lead


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    if n > len(_known[0]):
        for i, base in enumerate((_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            powers = np.full(2 * n, base)
            powers[0] = 1
            _known[i] = np.cumprod(powers)
    return _known[0], _known[1]


_known = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each of the first ``n`` runs of ``SPREAD`` values."""
    padded = np.full(-(-len(values) // SPREAD) * SPREAD, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, SPREAD)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[SPREAD - 1:SPREAD - 1 + n])


# -- sorting -----------------------------------------------------------------

def _texts_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each block with the bytes they all share, those around a very common anchor in bands."""
    for batch in batches:
        rows = []
        for text, blocks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            for b in blocks:
                width, anchor = BAND if b["alike"] > COMMON else SPREAD, b["start"] + b["lead"]
                for low in range(0, SPREAD, width):
                    high = min(low + width, SPREAD) - 1  # the anchor's place in these strings
                    first, last = max(b["lead"] - high, 0), min(b["lead"] - low, b["n"] - 1)
                    if first <= last:
                        rows.append((text[anchor - low:anchor - high + STRING], b["anchor"], b["block"], b["copies"] > 1, first,
                                     last - first + 1, b["lead"] - first, text[b["start"] + first:b["start"] + last + STRING]))
        columns = list(zip(*rows)) or [()] * 8
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["shared", "anchor", "block", "whole", "first", "n", "lead", "text"])


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings in a bucket's blocks that occur in another block too."""
    for piece in _pieces(batches):
        first, n, lead = (piece[name].to_numpy().astype(np.int64) for name in ("first", "n", "lead"))
        texts = piece["text"].to_pylist()
        anchors = np.cumsum([0] + [len(t) for t in texts])[:-1] + lead
        data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        del texts
        again = np.zeros((len(n), SPREAD + 2), bool)  # one column more at both ends closes all runs
        # Equal strings have their anchor at the same place, so one place is sorted at a time.
        for place in range(SPREAD):
            having = np.flatnonzero((lead >= place) & (lead - n < place))
            twice = having[repeated_strings(data, anchors[having] - place)]
            again[twice, lead[twice] - place + 1] = True
        again[piece["whole"].to_numpy()] = False
        of, heads = np.nonzero(again[:, 1:] & ~again[:, :-1])
        ends = np.nonzero(again[:, :-1] & ~again[:, 1:])[1] - 1
        yield pa.RecordBatch.from_arrays(
            [piece["anchor"].combine_chunks().take(pa.array(of)), piece["block"].combine_chunks().take(pa.array(of)),
             pa.array(first[of] + heads, pa.int32()), pa.array(first[of] + ends, pa.int32())],
            names=["anchor", "block", "first", "last"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A sorted bucket in pieces; rows with the same shared bytes stay together."""
    held, size = [], 0
    for batch in batches:
        if size >= PIECE and len(batch):
            same = pc.sum(pc.equal(batch["shared"], held[-1]["shared"][-1])).as_py()
            if same < len(batch):
                yield pa.Table.from_batches([*held, batch[:same]])
                held, size, batch = [], 0, batch[same:]
        if len(batch):
            held.append(batch)
            size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def repeated_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the ``starts`` whose 200-byte string another start has too.

    Multikey quicksort with eight bytes as one key: each round sorts the strings
    that are still tied by their next key and drops those left alone.
    """
    keys = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # eight bytes from each place on
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, STRING, 8):
        key = keys[starts[tied] + depth].astype(np.uint64)
        order = np.lexsort((key, group))
        key, group, tied = key[order], group[order], tied[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[:len(key)]
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)[:len(new)]
        tied, group = tied[~alone], group[~alone]
        if not len(tied):
            break
    return tied


# -- result ------------------------------------------------------------------

def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            kept, at, removed, n_spans = hashlib.sha256(), 0, 0, 0
            for start, end in _merged(spans or ()):
                kept.update(text[at:start])
                at, removed, n_spans = end, removed + end - start, n_spans + 1
            kept.update(text[at:])
            rows.append((doc_id, len(text), removed, n_spans, kept.hexdigest()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _merged(spans) -> Iterator[tuple[int, int]]:
    open_start = open_end = None
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if open_end is None or start > open_end:
            if open_end is not None:
                yield open_start, open_end
            open_start, open_end = start, end
        else:
            open_end = max(open_end, end)
    if open_end is not None:
        yield open_start, open_end


def document_repeated_strings(spark: SparkSession, table_root: str) -> DataFrame:
    """All documents without strings of 200 bytes that occur more than once."""
    return without_repeats(read_table(spark, table_root, "documents"))
