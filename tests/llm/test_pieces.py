"""SentencePiece BPE against the library."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from citybeat.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe():
    with open(MODEL, "rb") as f:
        return piece_bpe.PieceBpe(f.read())


def test_equals_the_library(bpe):
    library, r = SentencePieceProcessor(model_file=MODEL), random.Random(3)
    alphabets = ["ab ", "aeiourstn ", "=-_ ", "éà漢字😀 ", "́  \t\n\r​▁ ", "0123٣Ⅳ ", "ACGT", "     a", "<>/s0x4A"]
    for n in [*range(60)] * 9 + [800, 3000] * 9:
        text = "".join(r.choice("".join(alphabets[n % 9:n % 9 + 2])) for _ in range(n))
        ids = np.frombuffer(b"".join(bpe.encode(text)), "<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert "".join(bpe.decode(iter([ids.tobytes()]))) == library.decode(ids.tolist())


def test_short_memory_and_small_blocks_change_nothing(bpe, monkeypatch):
    text = "some  words\n\n and 'll " + "x" * 50 + "\t ünknown ☃☃ " * 9
    whole = b"".join(bpe.encode(text))
    for limit in ("BLOCK_CHARS", "REMEMBERED_WORDS", "REMEMBERED_PAIRS"):
        monkeypatch.setattr(piece_bpe, limit, 3)
    assert b"".join(bpe.encode(text)) == whole


def test_round_trip(docs, documents, no_docs):
    library = SentencePieceProcessor(model_file=MODEL)

    def expected(doc_id, text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode())
    got = piece_bpe.piece_round_trip(docs, MODEL).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((expected(*d[:2]) for d in documents), key=repr)
    assert piece_bpe.piece_round_trip(no_docs, MODEL).count() == 0
