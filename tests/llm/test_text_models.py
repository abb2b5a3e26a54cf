"""Tokenizers, language-model scores, toxicity and benchmark search."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citybeat.llm import bpe, byte_model, decontamination, gated_network, lm_scoring, token_counts, toxicity


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# -- byte-level BPE -----------------------------------------------------------

@pytest.fixture(scope="module")
def byte_bpe():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        return bpe.ByteBpe(f.read())


def test_bpe_equals_the_library(byte_bpe):
    library, r = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), random.Random(1)
    alphabets = ["ab", "aeiounrst", "=-_", "éà漢字😀", "́  \t\n\r\x0b\x0c\x85​", "0123٣Ⅳ²", "ACGT"]
    for n in [*range(60)] * 8 + [800, 3000, 9000] * 6:
        text = "".join(r.choice("".join(alphabets[n % 7:n % 7 + 2])) for _ in range(n)) + r.choice(["", "<|endoftext|>", "'s it'll"])
        ids = np.frombuffer(b"".join(byte_bpe.encode(text)), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(byte_bpe.decode(iter([ids.tobytes()]))) == text


def test_bpe_cut_into_blocks_changes_nothing(byte_bpe, monkeypatch):
    text = ("some  words\n\n and 'll " + "x" * 50 + "\t ") * 40
    whole = b"".join(byte_bpe.encode(text))
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 7)
    assert b"".join(byte_bpe.encode(text)) == whole


def test_bpe_round_trip(docs, documents):
    import hashlib
    got = {(r.doc_id, r.decoded_sha256) for r in bpe.bpe_round_trip(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert got == {(r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in documents}


# -- token counts -------------------------------------------------------------

def test_token_counts_and_cache(spark, docs, documents, tmp_path):
    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = sorted(((r[0], len((r[1] or "").encode()), n := len(library.encode(r[1] or "", add_special_tokens=False).ids), n > 100)
                   for r in documents), key=repr)
    count = lambda d: token_counts.token_counts(d, path, cache, limit=100, words_apart=True)
    assert rows(count(docs.where("doc_id < 20"))) == [w for w in want if w[0] is not None and w[0] < 20]
    first = spark.read.parquet(cache).count()
    assert rows(count(docs)) == want
    stored = spark.read.parquet(cache)
    assert first < stored.count() == stored.select("content_sha256").distinct().count()


def test_token_counts_with_sentencepiece(docs, documents, tmp_path):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = token_counts.token_counts(docs, tokenizer("piece_bpe_32k.model"), str(tmp_path / "cache"))
    assert rows(got.select("doc_id", "n_tokens")) == sorted(((r[0], len(model.encode(r[1] or ""))) for r in documents), key=repr)


# -- language-model scores ----------------------------------------------------

def test_base_scores(docs, documents):
    held = {r[0]: r[0] is not None and zlib.crc32(str(r[0]).encode()) % 10 == 0 for r in documents}
    split = lambda t: (t or "").encode().lower().split() + ["end"]
    counts = Counter(w for r in documents if not held[r[0]] for w in split(r[1]))
    n, types = sum(counts.values()), len(counts)
    want = sorted(((r[0], held[r[0]], len(w := split(r[1])), sum(counts[x] > 0 for x in w), n,
                    round(sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (types + 1))) for x in w), 6)) for r in documents), key=repr)
    got = lm_scoring.lm_scores(docs)
    assert rows(got.withColumn("base_score", F.round("base_score", 6)).drop("score")) == want
    assert all(r.score < 0 for r in got.collect())


def model_of(texts):
    grams, counts = np.unique(byte_model.strings(texts), return_counts=True)
    levels = [(grams, byte_model.shares(grams, counts))]
    for order in range(byte_model.ORDER - 1, -1, -1):
        grams, counts = np.unique(byte_model.suffixes(grams, order + 1), return_counts=True)
        levels.insert(0, (grams, byte_model.shares(grams, counts)))
    return byte_model.ByteModel(levels)


def test_byte_probabilities_sum_to_one():
    model = model_of([b"the cat sat on the mat", b"a cat", b""])
    for context in (b"\xfe" * 5, b"e cat", b"zzzzz", b"n the"):
        packed = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert math.isclose((10.0 ** model.log10(packed)).sum(), 1, rel_tol=1e-5)


def test_long_texts_score_like_short_blocks(monkeypatch):
    model, text = model_of([b"abracadabra" * 9]), b"abra cadabra " * 50
    whole = model.scores([text, b"", b"abra"])
    monkeypatch.setattr(byte_model, "BLOCK", 64)
    assert np.allclose(model.scores([text, b"", b"abra"]), whole)


def test_rare_strings_count_in_a_large_corpus(spark):
    # Made-up words. Most strings of the last texts are seen once in 18 MB.
    r = random.Random(3)
    prose = lambda n: " ".join("".join(r.choice("abcdefghiklmnoprstuvwz") for _ in range(5)) for _ in range(n))
    common = prose(1000) * 50
    texts = [common] * 66 + [prose(200) for _ in range(20)]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    want = model_of([t.encode() for t, h in zip(texts, held) if not h]).scores([t.encode() for t in texts])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {s.doc_id: s.score for s in lm_scoring.lm_scores(docs).collect()}
    assert sum(len(t) for t, h in zip(texts, held) if not h) > 1 << 24
    assert np.allclose([got[i] for i in range(len(texts))], want, rtol=1e-5)


def test_scores_beat_word_frequencies_on_held_out_texts(spark):
    # Every word is followed by one of three, which word frequencies cannot know.
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgilmnoprstu") for _ in range(5)) for _ in range(200)]
    text = lambda at=0: " ".join(words[at := (at * 3 + r.randint(1, 3)) % 200] for _ in range(120))
    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    held = lm_scoring.lm_scores(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


# -- toxicity -----------------------------------------------------------------

def test_network_gradient():
    net, r = gated_network.GatedNetwork(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    projected = r.standard_normal((9, 2, 3 * gated_network.HIDDEN))
    projected[0], projected[0, :, :gated_network.HIDDEN] = 0, 60
    ids = np.array([[1, 2, 3, 4, 5], [6, 7, 8, 0, 0]], np.int32)
    logit, memory = net._forward(projected, ids, keep=True)
    grads, d_projected = net.gradients(projected, ids, np.array([1.0, -2.0]), memory)
    loss = lambda: float(net._forward(projected, ids)[0] @ np.array([1.0, -2.0]))
    for name, array, d in [(k, net.p[k], g) for k, g in grads.items()] + [("projected", projected[1:], d_projected[1:])]:
        at = tuple(r.integers(0, s) for s in array.shape)
        before = array[at]
        array[at] = before + 1e-2
        high = loss()
        array[at] = before - 1e-2
        low = loss()
        array[at] = before
        assert abs((high - low) / 2e-2 - d[at]) < 5e-3, name


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults: forms of one stem, most of them seen only once.
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(r.randint(3, 8)))
    def text(toxic):
        found = [word() for _ in range(r.randint(20, 150))]
        for _ in range(3 * toxic):
            found.insert(r.randint(0, len(found)), "grukz" + word()[:3])
        return " ".join(found)
    data = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data] + [(9000, None)], "doc_id long, toxic int")
    scores = toxicity.score_documents(docs, labels).join(labels, "doc_id", "left").collect()
    held = [s for s in scores if s.held_out and s.toxic is not None]
    assert len(held) > 80 and sum(s.predicted == s.toxic for s in held) >= 0.95 * len(held)
    assert len(scores) == 1202 and all(0 <= s.score <= 1 for s in scores)


def test_toxicity_without_labels(docs, documents, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_documents(docs, labels).collect()} <= {0, 1}
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


# -- benchmark search ---------------------------------------------------------

def test_contained_items(spark, docs, documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    passage, long_text = documents[5][1], documents[16][1]
    words = long_text.split()
    items = [(1, passage), (2, " ".join(words[500:540])), (3, " ".join(words[10:40] + [f"never{i}" for i in range(20)])), (4, "one two three four"),
             (5, None), (6, ""), (7, "nothing like this is in any of them"), (2, " ".join(words[500:540]))]
    want = set()
    for doc_id, text in {(r[0], r[1]) for r in documents}:
        for item_id, item in items:
            q = shingles(item)
            if q and 4 * len(q & shingles(text)) >= 3 * len(q):
                want.add((doc_id, item_id, len(q), len(q & shingles(text))))
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found.drop("containment")) == sorted(want, key=repr)
    assert {w[1] for w in want} == {1, 2, 4}


@pytest.mark.parametrize("job", [
    lambda d: bpe.bpe_round_trip(d, tokenizer("byte_bpe_50k.json")), lm_scoring.lm_scores,
    lambda d: decontamination.contained_items(d, d, item_id_col="doc_id")])
def test_empty_table(no_docs, job):
    assert job(no_docs).collect() == []


def test_token_counts_of_empty_table(no_docs, tmp_path):
    assert token_counts.token_counts(no_docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "c")).collect() == []
