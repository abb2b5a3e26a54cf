"""Encoding and decoding with SentencePiece BPE models, from a table of last tokens.

Merging neighbours in the order of their scores has a property that allows one
pass from left to right: a sequence of tokens is the encoding of its text when
every two neighbours alone stay as they are.  So every prefix of a text has
exactly one possible last token: the one that ends there and gets along with
the last token of the prefix before it.  An automaton finds the tokens that end
at each character; the ids are then read off the table from the end backwards.

No token reaches from a word into the blank after it, so words are encoded one
by one and frequent ones are remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citybeat.llm.bpe import tokenizer_file
from citybeat.llm.tables import read_table

BLANK = "▁"
# A blank after a non-blank starts a new word, so texts can be cut there.
CUT = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")
BLOCK_CHARS = 1 << 18
REMEMBERED_WORDS = 1 << 19
REMEMBERED_PAIRS = 1 << 20
NEVER = float("-inf")

# Every byte that is no part of a UTF-8 character becomes one U+FFFD.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def joinable(pieces: list[str]) -> list[set[str]]:
    """Groups of characters, blanks aside, such that neighbours within a piece are in one group."""
    group_of: dict[str, set[str]] = {}
    for piece in pieces:
        inner = piece.strip(BLANK)
        for a, b in zip(inner, inner[1:] or inner):
            one, other = group_of.setdefault(a, {a}), group_of.setdefault(b, {b})
            if one is not other:
                one |= other
                group_of.update(dict.fromkeys(other, one))
    return list({id(group): group for group in group_of.values()}.values())


class TokenPairs(dict):
    """Whether two tokens stay as they are when only they are merged; remembers what it was asked."""

    def __init__(self, stay_apart):
        super().__init__()
        self.stay_apart = stay_apart

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        fits = self[pair] = self.stay_apart(*pair)
        return fits


class PieceBpe:
    """Encoder and decoder for one SentencePiece model of the BPE kind (the bytes of its file).

    The model must fall back to bytes for unknown characters and keep texts as
    they are, apart from a blank put before them; others raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        reserved = {i for i in ids if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        self.id_of = {pieces[i]: i for i in ids if i not in reserved}
        self.score = {piece: library.get_score(i) for piece, i in self.id_of.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)) or library.normalize("ﬁ  a ") != f"{BLANK}ﬁ{BLANK * 2}a{BLANK}":
            raise ValueError("only models with byte fallback that leave texts unchanged are supported")
        longer = [p for p in self.id_of if len(p) > 1]
        joined = set("".join(longer))
        if any(CUT.search(p) for p in longer) or not joined <= self.id_of.keys() or any(map(library.is_unused, ids)):
            raise ValueError("unused pieces, pieces across words or of unknown characters are not supported")
        # A word is a run of characters that pieces can join, after any blanks; others stand alone.
        groups = ["".join(map(re.escape, sorted(group))) for group in joinable(longer)]
        runs = [f"{BLANK}*[{group}]+" for group in sorted(groups, key=len, reverse=True)]
        self.words = re.compile("|".join([f"[^{BLANK}{''.join(groups)}]", *runs, f"{BLANK}+"]))
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.piece_of = {i: p for p, i in self.id_of.items()}
        token_bytes = {i: p.replace(BLANK, " ").encode() for i, p in self.piece_of.items()}
        token_bytes |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        token_bytes[library.unk_id()] = library.decode([library.unk_id()]).encode()
        texts = [token_bytes.get(i, b"") for i in ids]
        self.token_texts = np.frombuffer(b"".join(texts), np.uint8)
        self.token_sizes = np.array([len(t) for t in texts])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.ending = ahocorasick.Automaton()
        # How the first and the last part of each token grow while it is merged.
        self.firsts: dict[int, list[tuple[str, float]]] = {}
        self.lasts: dict[int, list[tuple[str, float]]] = {}
        for piece, i in self.id_of.items():
            parts, self.firsts[i], self.lasts[i] = self._merged(piece)
            if parts == [piece]:
                self.ending.add_word(piece, (i, len(piece)))
        self.ending.make_automaton()
        self.stay = TokenPairs(self._stay_apart)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit integers, in chunks, with the begin and end ids."""
        yield self.begin.to_bytes(4, "little")
        text = (BLANK + text).replace(" ", BLANK) if text else ""
        start = 0
        while start < len(text):
            found = CUT.search(text, start + BLOCK_CHARS)
            cut = found.start() if found else len(text)
            words = self.words.findall(text, start, cut)
            yield b"".join(map(self._known(words).__getitem__, words))
            start = cut
        yield self.end.to_bytes(4, "little")

    def _known(self, words: list[str]) -> dict[str, bytes]:
        """The ids of all these words, at least."""
        if len(self.known) >= REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        for word in set(words).difference(known):
            known[word] = array("I", self.tokens(word)).tobytes()
        return known

    def tokens(self, word: str) -> list[int]:
        """The ids of one word, from the last token of each of its prefixes."""
        if len(word) == 1 and word not in self.id_of:
            return [self.byte_ids[b] for b in word.encode()]
        last, sizes, done, stay = [-1], [0], -1, self.stay
        for at, (token, size) in self.ending.iter(word):
            if at != done and (size > at or stay[last[-size], token]):
                last.append(token)
                sizes.append(size)
                done = at
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Follows the parts that meet between the tokens: they must never merge before one of them grows."""
        lasts, firsts = self.lasts[left], self.firsts[right]
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = lasts[i], firsts[j]
            meets, grows = self.score.get(a + b, NEVER), max(a_grows, b_grows)
            if meets > grows:
                return False
            if grows == NEVER:
                return True
            if meets == grows or a_grows == b_grows:  # the order of equal scores depends on their places
                a, b = self.piece_of[left], self.piece_of[right]
                return self._merged(a + b)[0] == [a, b]
            i, j = i + (a_grows > b_grows), j + (b_grows > a_grows)

    def _merged(self, short: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Merges a few characters: always the neighbours with the best score, leftmost first.

        Returns the parts left, then all that were first and all that were last,
        each with the lowest score that was merged until it grew.
        """
        parts, lowest, firsts, lasts = list(short), float("inf"), [], []
        while len(parts) > 1:
            scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            i, lowest = scores.index(best), min(lowest, best)
            if i == 0:
                firsts.append((parts[0], lowest))
            if i == len(parts) - 2:
                lasts.append((parts[-1], lowest))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts, [*firsts, (parts[0], NEVER)], [*lasts, (parts[-1], NEVER)]

    def decode(self, chunks: Iterator[bytes]) -> Iterator[str]:
        """The text of an encoded text's ids, given in chunks, without the blank that encoding puts before it."""
        state = codecs.getincrementaldecoder("utf-8")("each-byte")
        at_start = True
        for chunk in chunks:
            ids = np.frombuffer(chunk, "<u4")
            sizes = self.token_sizes[ids]
            shifts = self.token_starts[ids] - np.cumsum(sizes) + sizes
            raw = self.token_texts[np.arange(sizes.sum()) + np.repeat(shifts, sizes)].tobytes()
            if at_start and raw:
                raw, at_start = raw.removeprefix(b" "), False
            yield state.decode(raw)
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def loaded(model: bytes) -> PieceBpe:
    """The model, kept with its remembered words for the next task of the same worker."""
    return PieceBpe(model)


RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def piece_round_trip(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input row.

    ``model`` is the path of a SentencePiece BPE model.  The begin and end ids
    count as tokens.  Null texts count as empty and have only these two.
    Strings such as ``<s>`` inside a text are ordinary text.  Repeated rows are
    encoded each; further columns are ignored.
    """
    with open(model, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(definition.value)
        for batch in batches:
            rows = [_round_trip(bpe, text.as_py() or "") for text in batch.column(1)]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, RESULT))


def _round_trip(bpe: PieceBpe, text: str) -> tuple[int, str, str]:
    ids_hash, text_hash, n_bytes = hashlib.sha256(), hashlib.sha256(), 0

    def chunks():
        nonlocal n_bytes
        for chunk in bpe.encode(text):
            ids_hash.update(chunk)
            n_bytes += len(chunk)
            yield chunk
    for part in bpe.decode(chunks()):
        text_hash.update(part.encode())
    return n_bytes // 4, ids_hash.hexdigest(), text_hash.hexdigest()


def document_pieces(spark: SparkSession, table_root: str) -> DataFrame:
    """Token counts and digests of all documents under the 32k SentencePiece vocabulary."""
    return piece_round_trip(read_table(spark, table_root, "documents"), tokenizer_file("piece_bpe_32k.model"))
