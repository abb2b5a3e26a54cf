"""Stretches of text in which the same few words repeat over and over.

A run is a stretch of words with a smallest period q, at least four times as
long as q, that cannot be extended.  Words q apart then agree over three
periods or more, so it is enough to look at every (3q/2)-th word: the harmonic
sum of these grids over all q grows little faster than the text.  How far words
q apart agree from a grid point on comes from ``CommonExtensions``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citybeat.llm.common_extensions import CommonExtensions

REPEATS = 4
SHORTEST_RUN = 6
BATCH_WORDS = 1 << 18
GRID_POINTS = 1 << 20


def find_runs(items: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period.

    ``items`` are texts one after another, as word numbers, each followed by a
    number that occurs once only; ``longest`` is the length of the longest text.
    """
    extension = CommonExtensions(items)
    periods = np.arange(1, longest // REPEATS + 1)
    agree = np.maximum(SHORTEST_RUN, REPEATS * periods) - periods  # places that agree with the one a period on
    steps = agree // 2
    points = -(-np.maximum(len(items) - periods, 0) // steps)
    found = []
    block = np.cumsum(points) // GRID_POINTS
    for one in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(block)) + 1):
        if len(one):
            found.append(_runs_of(items, extension, periods[one], steps[one], agree[one], points[one]))
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    # A stretch also has every multiple of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(items, extension, periods, steps, agree, points) -> np.ndarray:
    """Runs with these periods, from their grids of starting points."""
    which = np.repeat(np.arange(len(periods)), points)
    at = (np.arange(len(which)) - np.repeat(np.cumsum(points) - points, points)) * steps[which]
    same = np.flatnonzero(items[at] == items[at + periods[which]])
    at, which = at[same], which[same]
    q, step, agree = periods[which], steps[which], agree[which]
    length = extension(at, at + q)
    # The first grid point of the stretch alone leaves this much of it, and finds it once.
    enough = length > agree - step
    at, q, step, agree, length = (x[enough] for x in (at, q, step, agree, length))
    before = np.maximum(at - step, 0)
    first = (at == 0) | (extension(before, before + q) < at - before)
    at, q, agree, length, low = (x[first] for x in (at, q, agree, length, before))
    start = at.copy()  # the smallest place from which words a period apart agree up to the grid point
    while (low < start).any():
        middle = (low + start) // 2
        reaches = extension(middle, middle + q) >= at - middle
        start = np.where(reaches, middle, start)
        low = np.where(reaches, low, middle + 1)
    whole = at - start + length >= agree
    return np.stack([start, at + length + q, q], axis=1)[whole]


def _batch_runs(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs (start, length, period), and its words without the repeats."""
    words = [w for text in texts for w in text]
    number = dict(zip(dict.fromkeys(words), count()))
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes + 1) - 1
    items = np.empty(len(words) + len(texts), np.int64)
    is_word = np.ones(len(items), bool)
    is_word[ends] = False
    items[is_word] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    items[ends] = len(number) + np.arange(len(texts))
    runs = find_runs(items, int(sizes.max()))
    owner = np.searchsorted(ends, runs[:, 0])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    found, kept = [], []
    for i, text in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [ends[i] - sizes[i], ends[i] - sizes[i], 0]
        if len(own):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 1], -1)
            text = [text[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        found.append(np.stack([own[:, 0], own[:, 1] - own[:, 0], own[:, 2]], axis=1))
        kept.append(b" ".join(text))
    return found, kept


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, runs, text``.

    ``runs`` lists ``(start, length, period)`` in words counted from 0, by
    start, then period.  ``text`` holds the words outside runs and the first
    period of each run, joined by single blanks.  Words are split at ASCII white
    space.  Null and empty texts have no runs and an empty ``text``; repeated
    rows are treated each; further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, held = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= BATCH_WORDS or i == batch.num_rows - 1:
                    runs, kept = _batch_runs(texts)
                    flat = np.concatenate(runs)
                    offsets = np.cumsum([0, *map(len, runs)])
                    structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(RUNS.value_type))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)),
                         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                         pa.array([k.decode() for k in kept], pa.string())],
                        names=["doc_id", "runs", "text"])
                    start, texts, held = i + 1, [], 0
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"))


def run_digests(runs: DataFrame) -> DataFrame:
    """A line per document: number of runs, the longest one, digests of all runs and of the text left.

    Of equally long runs the first counts, then the one with the smallest
    period.  Without runs its columns are null and ``runs_sha256`` is the digest
    of no text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("longest.col2")).alias("start"), F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
                    F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
