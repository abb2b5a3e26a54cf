"""Periodic runs against a search through all periods."""

import random

import numpy as np

from citybeat.llm import periodic_runs
from citybeat.llm.common_extensions import CommonExtensions


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words):
    gone = {i for start, length, period in every_run(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(r):
    kinds, n = r.choice([1, 2, 2, 3, 20]), r.randrange(r.choice([1, 20, 80, 300]))
    words = [f"w{r.randrange(kinds)}" for _ in range(n)]
    if n and r.random() < .6:
        a, p = r.randrange(n), r.randint(1, n // 4 + 1)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_common_extensions():
    r = random.Random(5)
    for size in (1, 2, 30, 400):
        items = np.array([r.randrange(2) for _ in range(size // 2)] * 2 + [9])
        pairs = [(i, j) for i in range(len(items)) for j in range(len(items)) if i != j][:20000]
        got = CommonExtensions(items)(*np.array(pairs or np.empty((0, 2), int)).T)
        for (i, j), length in zip(pairs, got):
            end = max(i, j) + length
            assert (items[i:i + length] == items[j:j + length]).all() and items[i + length] != items[j + length] and end < len(items)


def test_runs_equal_the_slow_search(spark, monkeypatch):
    r = random.Random(1)
    texts = [made_up_words(r) for _ in range(250)]
    rows = [(i, "\n ".join(words)) for i, words in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    for points, words in ((1 << 20, 1 << 18), (40, 500)):
        monkeypatch.setattr(periodic_runs, "GRID_POINTS", points)
        monkeypatch.setattr(periodic_runs, "BATCH_WORDS", words)
        for row in periodic_runs.periodic_runs(df).collect():
            assert [tuple(run) for run in row.runs] == every_run(texts[row.doc_id])
            assert row.text == without_repeats(texts[row.doc_id])


def test_runs_of_odd_rows(spark, docs, documents, no_docs):
    got = {(row.doc_id, row.text) for row in periodic_runs.periodic_runs(docs).collect()}
    assert got == {(d[0], without_repeats([w.decode() for w in (d[1] or "").encode().split()])) for d in documents}
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(no_docs)).count() == 0


def test_a_very_long_text_of_one_word():
    found, kept = periodic_runs._batch_runs([[b"a"] * 200_000, [], [b"a"]])
    assert [runs.tolist() for runs in found] == [[[0, 200_000, 1]], [], []] and kept == [b"a", b"", b"a"]
