"""Groups of near copies by an exact join on word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group holds what links connect.

1. Shingles that occur in one text only can link nothing.  A linked text has at
   least three quarters of its shingles in common with another, so a first,
   compact exchange of shingle hashes leaves out every text with fewer shared
   ones: most of a corpus.
2. The remaining sets are joined by prefix.  Rarest first, the first quarter of
   two linked sets must meet.  Texts of equal prefix and size form one group, so
   that common beginnings are compared once.
3. Thousands of near copies share the same prefixes.  Each shingle's texts are
   compared with one of them, the hub, first; what that connects is one class,
   and then only texts of different classes are compared.  No pair that could
   connect two classes is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.tables import read_table, stored
from citybeat.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
CHUNK_SHINGLES = 4_000_000
HUB_ROUNDS = 1
# Frequencies are kept for this many classes of shingles, whatever the corpus; they only set an order.
FREQUENCY_BITS = 20
# The table that tells which texts may be near copies has at most this many rows of 64 bits, whatever the corpus.
FILTER_WORDS = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words, or null, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest identifier in the text's group.  Rows that
    share an identifier are in one group; rows without one are linked with
    nothing and have no ``component_id``.  Further columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    counts = stored(shared_shingles(docs), "shared-shingles")
    suspects = (counts.where("doc_id IS NOT NULL AND n_shingles > 0")
                .where(F.col("n_shared") * 100 >= F.col("n_shingles") * MIN_SIMILARITY).select("doc_id").distinct())
    sets = stored(_mostly_among(docs, suspects).join(suspects, "doc_id", "left_semi").mapInArrow(
        _sets, "doc_id bigint, set_key binary, size int, shingles binary"), "shingle-sets")
    nodes = stored(sets.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"),
                                               F.first("shingles").alias("shingles")), "distinct-sets")
    copies = sets.join(nodes.select("set_key", "node"), "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(copies.union(_links(nodes)), "a", "b")
    return (counts.join(groups, counts["doc_id"] == groups["node"], "left")
            .select("doc_id", F.col("n_shingles").cast("bigint"), F.coalesce("component", "doc_id").alias("component_id")))


def _mostly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose identifier is in ``ids``, and few others.

    Identifiers set bits in a table of fixed size, which every task gets, so
    that most other texts need not be shuffled.  The more bits are set, the more
    rows pass; an exact join follows.
    """
    word = F.expr(f"shiftright(xxhash64(doc_id), 6) & {FILTER_WORDS - 1}")
    bit = F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 AS int))")
    table = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return docs.join(F.broadcast(table), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


# -- which shingles occur in several texts -----------------------------------

def shared_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, n_shared``: how many of each text's shingles other texts have too.

    Hashes travel as packed arrays, dealt by their upper half, and are compared
    by their lower half; a rare chance match only keeps a text in the running.
    A shingle repeated within a chunk of texts leaves it once, so the most
    common ones do not pile up anywhere.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = "chunk string, n_docs int, doc_ids array<bigint>, sizes binary, counts binary"
    return (docs.mapInArrow(lambda batches: _deal(batches, buckets),
                            f"bucket int, {texts}, per_doc binary, once binary, repeated binary")
            .groupBy("bucket").applyInArrow(_count_shared, texts)
            .groupBy("chunk").applyInArrow(_sum_counts, "doc_id bigint, n_shingles int, n_shared int"))


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    ids, sets, total = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            sets.append(shingle_set(text.as_py()))
            total += len(sets[-1])
            if total >= CHUNK_SHINGLES:
                yield _dealt(ids, sets, buckets)
                ids, sets, total = [], [], 0
    if ids:
        yield _dealt(ids, sets, buckets)


def _dealt(ids: list, sets: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    hashes = np.concatenate(sets)
    sizes = np.fromiter(map(len, sets), np.uint32, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.append(False, same) if len(order) else np.empty(0, bool)
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = again | np.append(again[1:], False)[:len(again)]
    heads = hashes[order][repeated[order] & ~again]
    here = np.bincount(owner[repeated], minlength=len(sets)).astype(np.uint32)
    once, heads_at = _by_bucket(hashes[~repeated], buckets), _by_bucket(heads, buckets)
    owners = owner[~repeated][once[2]]
    chunk = xxhash.xxh3_128_hexdigest(hashes.tobytes() + repr(ids).encode())
    home = int(chunk[:8], 16) % buckets
    rows = []
    for b in range(buckets):
        part = slice(once[1][b], once[1][b + 1])
        rows.append({
            "bucket": b, "chunk": chunk, "n_docs": len(ids),
            "doc_ids": ids if b == home else None, "sizes": sizes.tobytes() if b == home else None,
            "counts": here.tobytes() if b == home else None,
            "per_doc": _packed(np.bincount(owners[part], minlength=len(ids))), "once": once[0][part].tobytes(),
            "repeated": heads_at[0][heads_at[1][b]:heads_at[1][b + 1]].tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
        ("bucket", pa.int32()), ("chunk", pa.string()), ("n_docs", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.binary()), ("counts", pa.binary()), ("per_doc", pa.binary()), ("once", pa.binary()),
        ("repeated", pa.binary())]))


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower halves in order of their bucket, where each bucket begins, and the order."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    return hashes.astype(np.uint32)[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), order


def _packed(counts: np.ndarray) -> bytes:
    """Counts in one byte each where that is enough, else in four."""
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.uint32).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8 if len(data) == n else np.uint32)


def _count_shared(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    halves = lambda name: [np.frombuffer(r[name], np.uint32) for r in rows]
    once, repeated = halves("once"), halves("repeated")
    every = np.sort(np.concatenate(once + repeated + repeated))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    out = []
    for row, values in zip(rows, once):
        at = np.searchsorted(shared, values)
        found = shared[np.minimum(at, len(shared) - 1)] == values if len(shared) else np.zeros(len(values), bool)
        owner = np.repeat(np.arange(row["n_docs"]), _unpacked(row["per_doc"], row["n_docs"]))
        counts = np.bincount(owner[found], minlength=row["n_docs"])
        if row["counts"] is not None:
            counts = counts + np.frombuffer(row["counts"], np.uint32)
        out.append({k: row[k] for k in ("chunk", "n_docs", "doc_ids", "sizes")} | {"counts": _packed(counts)})
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("chunk", pa.string()), ("n_docs", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()),
        ("counts", pa.binary())]))


def _sum_counts(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    homes = [r for r in rows if r["doc_ids"] is not None]
    n = rows[0]["n_docs"]
    total = sum(_unpacked(r["counts"], n).astype(np.int32) for r in rows)
    # Chunks with the same identifiers and texts share a name; their counts are then sums over all of them.
    return pa.table({"doc_id": pa.array([i for r in homes for i in r["doc_ids"]], pa.int64()),
                     "n_shingles": np.concatenate([np.frombuffer(r["sizes"], np.uint32) for r in homes]).astype(np.int32),
                     "n_shared": np.tile(total, len(homes)).astype(np.int32)})


# -- links between distinct sets ---------------------------------------------

def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array(map(len, sets), pa.int32()), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["doc_id", "set_key", "size", "shingles"])


def _links(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the same nodes as all pairs of similar sets do."""
    members, groups = _prefix_groups(nodes)
    postings = stored(groups.select("lead", "size", F.posexplode("prefix").alias("at", "shingle")), "prefix-postings")
    linked = tested = None
    classes = members.select("node", "lead", "size", F.col("node").alias("class"))
    for turn in range(HUB_ROUNDS + 1):
        if turn < HUB_ROUNDS:
            pairs = _hub_pairs(postings, classes, turn)
        else:
            pairs = _class_pairs(postings, classes)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidate-pairs")
        tested = pairs if tested is None else tested.union(pairs)
        found = stored(_verified(pairs, nodes), "similar-pairs")
        linked = found if linked is None else linked.union(found)
        if turn < HUB_ROUNDS:
            found = connected_components(linked, "a", "b")
            classes = stored(members.join(found, "node", "left").select(
                "node", "lead", "size", F.coalesce("component", "node").alias("class")), "classes")
    return linked


def _prefix_groups(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (node, size, lead) and groups (lead, size, prefix) of sets with equal prefix and size."""
    frequency = docs_frequency(nodes)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in batch.column(2):
                s = np.frombuffer(data.as_py(), np.uint64)
                needed = -(-len(s) * MIN_SIMILARITY // 100)
                order = np.lexsort((s, frequency.value[s >> np.uint64(64 - FREQUENCY_BITS)]))
                found.append(s[order[:len(s) - needed + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                                             names=["node", "size", "prefix"])
    prefixed = stored(nodes.select("node", "size", "shingles").mapInArrow(
        prefixes, "node bigint, size int, prefix array<bigint>"), "prefixes")
    groups = stored(prefixed.groupBy("size", "prefix").agg(F.min("node").alias("lead")), "prefix-groups")
    return stored(prefixed.join(groups, ["size", "prefix"]).select("node", "size", "lead"), "group-members"), groups


def docs_frequency(nodes: DataFrame):
    """Broadcast table of how many sets have a shingle of each hash class; its size is fixed."""
    slices = 64

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for batch in batches:
            for data in batch.column(0):
                np.add.at(total, np.frombuffer(data.as_py(), np.uint64) >> np.uint64(64 - FREQUENCY_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()),
                                          pa.array([t.tobytes() for t in np.split(total, slices)], pa.binary())],
                                         names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in table["counts"])
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})
    rows = (nodes.select("shingles").mapInArrow(tally, "slice int, counts binary")
            .groupBy("slice").applyInArrow(add, "slice int, counts binary").orderBy("slice").collect())
    total = np.frombuffer(b"".join(bytes(r["counts"]) for r in rows), np.uint32) if rows else np.zeros(1 << FREQUENCY_BITS, np.uint32)
    return nodes.sparkSession.sparkContext.broadcast(total)


def _can_be_similar(size_a, at_a, size_b, at_b):
    """Whether sets that first meet at these places can still have enough in common."""
    left = F.least(F.col(size_a) - F.col(at_a), F.col(size_b) - F.col(at_b))
    return left * (100 + MIN_SIMILARITY) >= (F.col(size_a) + F.col(size_b)) * MIN_SIMILARITY


def _hub_pairs(postings: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """For every shingle, one group's lead with the members of all others; and leads with their own members.

    A text's rarest shingles are its own, so the group in which a common shingle
    comes first has changed least and lies in the middle of its near copies.
    """
    rank = F.xxhash64("lead", F.lit(turn)) if turn else F.col("at") / F.col("size")
    hubs = postings.groupBy("shingle").agg(F.min(F.struct(rank.alias("rank"), "lead", "size", "at")).alias("hub"))
    pairs = (postings.join(hubs, "shingle").where((F.col("lead") != F.col("hub.lead")) & _can_be_similar("size", "at", "hub.size", "hub.at"))
             .select(F.col("hub.lead").alias("a"), "lead").distinct())
    pairs = pairs.union(classes.where("node = lead").select("node", "lead"))
    hub_class = classes.select(F.col("node").alias("a"), F.col("class").alias("hub_class"))
    return (pairs.join(hub_class, "a").join(classes.select("node", "lead", "class"), "lead")
            .where("node != a AND class != hub_class").select("a", F.col("node").alias("b")))


def _class_pairs(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of nodes that first meet at a prefix shingle and are in different classes.

    Of two similar sets, the smaller one must have the shingle early enough for a
    partner of its own size; few sets have a widespread shingle that early.  Sets of
    one class and size are compared as a group, by the earliest place of the
    shingle, and only groups that pass are expanded to their members.
    """
    own_size = F.expr(f"(size - at) * {100 + MIN_SIMILARITY} >= 2 * size * {MIN_SIMILARITY}")
    held = (postings.select("shingle", "at", "lead").join(classes, "lead")
            .select("shingle", "at", "node", "size", "class", own_size.alias("early")))
    mixed = (held.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                         F.min(F.when(F.col("early"), F.col("size"))).alias("least"))
             .where("low < high AND least IS NOT NULL").select("shingle", "least"))
    # A set without room for even the smallest partner meets nobody here.
    room = F.expr(f"(size - at) * {100 + MIN_SIMILARITY} >= (size + least) * {MIN_SIMILARITY}")
    held = stored(held.join(mixed, "shingle").where(room).drop("least"), "mixed-postings")
    groups = held.groupBy("shingle", "class", "size").agg(F.min("at").alias("at"), F.max("early").alias("early"))
    side = lambda df, name: df.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "shingle"])
    a, b = side(groups.where("early").drop("early"), "a"), side(groups.drop("early"), "b")
    pairs = a.join(b, (a["shingle"] == b["shingle"]) & (F.col("class_a") != F.col("class_b")) & (F.col("size_a") <= F.col("size_b"))
                   & _can_be_similar("size_a", "at_a", "size_b", "at_b")).drop(b["shingle"])
    for name in ("a", "b"):
        keys = ["shingle", f"class_{name}", f"size_{name}"]
        members = side(held.drop("early"), name)
        pairs = (pairs.drop(f"at_{name}").join(members, keys).where(_can_be_similar("size_a", "at_a", "size_b", "at_b")))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common * 100 >= (len(x) + len(y) - common) * MIN_SIMILARITY)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(check, "a bigint, b bigint"))


def document_near_copies(spark: SparkSession, table_root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, table_root, "documents"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose identifier is the smallest of its group, with all their columns."""
    groups = near_copies(docs, id_col, text_col)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, F.col(id_col) == F.col("_other"), "left_anti")
