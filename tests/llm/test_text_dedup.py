"""Exact, near, line and string dedup against brute-force versions."""

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citybeat.llm import exact_dedup, line_dedup, repeated_strings, shingle_join


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_duplicates(docs, documents):
    text = lambda t: re.sub(r"[\x20\x09-\x0d]+", " ", t or "")
    groups = {}
    for r in documents:
        groups.setdefault(text(r[1]), []).append(r[0])
    want = []
    for t, ids in groups.items():
        ids = sorted(ids, key=lambda i: (i is None, i))
        want += [(i, ids[0], len(ids), n == 0, hashlib.sha256(t.encode()).hexdigest()) for n, i in enumerate(ids)]
    assert rows(exact_dedup.exact_duplicates(docs)) == sorted(want, key=repr)


def test_exact_duplicates_over_many_runs(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("text")).repartition(11)
    got = exact_dedup.exact_duplicates(docs).where("kept").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(i, i, len(range(i, 200, 7))) for i in range(7)]


def test_exact_duplicates_match_reference_sql(spark, sf001):
    con_columns, want = _duck(sf001, exact_dedup.EXACT_DUPLICATES_SQL)
    got = exact_dedup.document_exact_duplicates(spark, sf001)
    assert got.columns == con_columns and rows(got) == sorted(want, key=repr)


def _duck(root, sql):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def test_without_exact_duplicates_keeps_whole_rows(docs):
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    normal = [re.sub(r"\s+", " ", r.text or "") for r in kept.collect()]
    assert len(set(normal)) == len(normal) == exact_dedup.exact_duplicates(docs).where("kept").count()


def shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies(docs, documents):
    sets = [(r[0], shingles(r[1])) for r in documents]
    label = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    want = sorted(((i, len(s), label[i]) for i, s in sets), key=repr)
    assert rows(shingle_join.near_copies(docs)) == want
    assert sum(i != c for i, _, c in want) >= 4


def test_near_copies_in_a_chain_and_a_crowd(spark):
    # Each text shares most words with the next one only; fifty more differ from one text in a single word.
    word = lambda i: f"w{i}"
    chain = [" ".join(map(word, range(i * 6, i * 6 + 100))) for i in range(12)]
    crowd = [" ".join([f"v{j}" for j in range(80)] + [f"own{i}"]) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(chain + crowd)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.near_copies(docs).collect()}
    assert set(got[i] for i in range(12)) == {0} and set(got[i] for i in range(12, 62)) == {12}


def test_texts_left_out_before_the_exchange(spark, monkeypatch):
    docs = spark.range(500).selectExpr("id AS doc_id", "'some text' AS text")
    wanted = docs.select("doc_id").where("doc_id % 50 = 0")
    kept = {r.doc_id for r in shingle_join._mostly_among(docs, wanted).collect()}
    assert set(range(0, 500, 50)) <= kept and len(kept) < 20
    monkeypatch.setattr(shingle_join, "FILTER_WORDS", 1)   # a full table lets more through, and loses none
    assert set(range(0, 500, 50)) <= {r.doc_id for r in shingle_join._mostly_among(docs, wanted).collect()}


def test_line_dedup(docs, documents):
    # Equal rows are one document.
    distinct = sorted({(r[0], r[1] or "") for r in documents}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, want = {}, {}
    for doc_id, text in distinct:
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if window in seen:
                gone.update(range(i, i + 3))
            seen[window] = True
        want[doc_id, text] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    got = line_dedup.repeated_lines(docs)
    by_id = Counter((r.doc_id, r.n_lines, r.n_removed, r.text) for r in got.collect() if r.doc_id is not None)
    assert by_id == Counter((r[0], *want[r[0], r[1] or ""]) for r in documents if r[0] is not None)
    assert got.where("doc_id = 4").first().text == ""


def brute_strings(documents, length=200):
    counts, out = Counter(), []
    texts = [(r[0], (r[1] or "").encode()) for r in documents]
    for _, t in texts:
        counts.update(t[i:i + length] for i in range(len(t) - length + 1))
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_repeated_strings(docs, documents):
    assert rows(repeated_strings.without_repeats(docs)) == brute_strings(documents)


def _blocks(n, alike, per_anchor=33, seed=7):
    """Texts made up for the test: blocks that have one of a few anchors in common and mostly differ around it."""
    rng = np.random.default_rng(seed)
    around = [rng.integers(97, 123, 152, np.uint8).tobytes() for _ in range(6)]
    rows = []
    for i in range(n):
        anchor = (b"%04d" % (i // per_anchor)) * 12
        before, after = around[rng.integers(6)], around[rng.integers(6)][:rng.integers(60, 153)]
        strings = len(before + anchor + after) - 199
        rows.append({"doc": i, "text": before + anchor + after, "blocks": [
            {"anchor": i // per_anchor, "block": i, "alike": alike, "copies": 1, "start": 0, "n": strings, "lead": 152}]})
    kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("anchor", "block", "alike", "copies", "start", "n", "lead")]))
    return pa.RecordBatch.from_arrays([pa.array([r["doc"] for r in rows]), pa.array([r["text"] for r in rows]),
                                       pa.array([r["blocks"] for r in rows], kind)], names=["doc_id", "text", "blocks"])


def _bucket(n, alike=2):
    table = pa.Table.from_batches(repeated_strings._texts_of_blocks(iter([_blocks(n, alike)]))).sort_by("shared")
    return table.combine_chunks().to_batches(max_chunksize=100)


def _found(batches):
    return {(r["block"], i) for b in repeated_strings._sorted(iter(batches)) for r in b.to_pylist()
            for i in range(r["first"], r["last"] + 1)}


def test_strings_of_blocks_are_found_in_pieces_and_in_bands(monkeypatch):
    texts = _blocks(300, 2)["text"].to_pylist()
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 199):
            places.setdefault(text[at:at + 200], []).append((i, at))
    want = {place for same in places.values() if len(same) > 1 for place in same}
    assert _found(_bucket(300)) == want
    monkeypatch.setattr(repeated_strings, "PIECE", 40_000)
    assert _found(_bucket(300)) == want
    assert _found(_bucket(300, alike=repeated_strings.COMMON + 1)) == want


def test_memory_of_a_bucket_is_bounded(monkeypatch):
    monkeypatch.setattr(repeated_strings, "PIECE", 400_000, raising=False)
    peaks = []
    for n in (1_500, 7_500):
        batches = _bucket(n)
        tracemalloc.start()
        for _ in repeated_strings._sorted(iter(batches)):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]


@pytest.mark.parametrize("job, columns", [
    (exact_dedup.exact_duplicates, 5), (shingle_join.near_copies, 3), (line_dedup.repeated_lines, 5),
    (repeated_strings.without_repeats, 5)])
def test_empty_table(no_docs, job, columns):
    result = job(no_docs)
    assert len(result.columns) == columns and result.collect() == []
