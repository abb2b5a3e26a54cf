"""Byte-level BPE encoding and decoding as a streaming transducer.

Encoding a piece of text merges neighbouring tokens in the order of the merge
list, so in principle a byte may change tokens far to its left.  It cannot do
so from arbitrarily far: ``sufficient_lookahead`` derives from the merge list
the number of bytes after which a token boundary is final.  The encoder emits
tokens as soon as they are final and holds no more than a fixed window of any
piece, however long.  The decoder turns tokens back into text with a UTF-8
state machine that carries incomplete characters over.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citybeat.llm.tables import read_table

# How byte-level BPE splits text into pieces, which no merge crosses.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank after a non-blank always starts a new piece, so texts can be cut there.
CUT = regex.compile(r"(?<=\S)(?=\s)")
BLOCK_CHARS = 1 << 18
REMEMBERED_PIECES = 1 << 19
REMEMBERED_PIECE_CHARS = 64
BATCH_ROWS = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that can still move it, at most.

    Compare the merging of a text with that of the same text cut short.  Let p
    be the end of the tokens both have in common; at first, p is the cut.  A
    merge (left, right) moves p, by the length of ``left``, only when ``right``
    starts at p on one side only.  After that, p is the start of ``left`` or of
    a token that grew from it, so the next merge to move p is a later one whose
    ``right`` begins with that ``left``.  The longest such chain bounds the way
    p can travel.
    """
    beginnings: dict[bytes, tuple[bytes, ...]] = {}
    travelled: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        from_right = max((travelled.get(t, 0) for t in beginnings.get(right, (right,))), default=0)
        reach = len(left) + from_right
        travelled[left] = max(travelled.get(left, 0), reach)
        longest = max(longest, reach)
        beginnings.setdefault(left + right, (*beginnings.get(left, (left,)), left + right))
    return longest


class ByteBpe:
    """Encoder and decoder for one byte-level vocabulary (the text of its tokenizer file)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        raw = lambda token: bytes(byte_of[c] for c in token)
        vocab = {raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in byte_of for c in t)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in pairs]
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(map(len, self.token_bytes.values()))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit integers, in chunks."""
        at = 0
        for found in self.specials.finditer(text):
            yield from self._plain(text, at, found.start())
            yield self.special[found[0]].to_bytes(4, "little")
            at = found.end()
        yield from self._plain(text, at, len(text))

    def _plain(self, text: str, start: int, end: int) -> Iterator[bytes]:
        while start < end:
            cut = end
            if end - start > BLOCK_CHARS and (found := CUT.search(text, start + BLOCK_CHARS, end)):
                cut = found.start()
            pieces = PIECES.findall(text, start, cut) if cut < end or end == len(text) else PIECES.findall(text[start:end])
            try:
                yield b"".join(map(self.known.__getitem__, pieces))
            except KeyError:
                yield b"".join(map(self._piece, pieces))
            start = cut

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            raw = piece.encode()
            ids = array("I", self._merged(raw) if len(raw) <= self.window else self.transduce(raw)).tobytes()
            if len(piece) <= REMEMBERED_PIECE_CHARS:
                if len(self.known) >= REMEMBERED_PIECES:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def transduce(self, piece: bytes) -> Iterator[int]:
        """The piece's tokens, each emitted once no further byte can change it."""
        start = 0
        while len(piece) - start > self.window:
            final = start + self.window - self.lookahead
            for token in self._merged(piece[start:start + self.window]):
                end = start + len(self.token_bytes[token])
                if end > final:
                    break
                yield token
                start = end
        yield from self._merged(piece[start:])

    def _merged(self, part: bytes) -> list[int]:
        """The tokens of a short byte string: always the earliest merge of the list, leftmost first."""
        ids = [self.byte_ids[b] for b in part]
        rank_of, merged, never = self.ranks.get, self.merged, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            i = ranks.index(rank)
            ids[i:i + 2] = [merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), never)
        return ids

    def decode(self, chunks: Iterator[bytes]) -> Iterator[str]:
        """The text of token ids given in chunks; bytes that are not UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield state.decode(b"".join(map(self.token_bytes.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield state.decode(b"", final=True)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def bpe_round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input row.

    ``tokenizer`` is the path of a byte-level BPE definition.  Special strings
    inside a text become their special tokens.  Null texts count as empty,
    with no tokens.  Further columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for batch in batches:
            rows = [_round_trip(bpe, text.as_py() or "") for text in batch.column(1)]
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, RESULT))


def _round_trip(bpe: ByteBpe, text: str) -> tuple[int, str, str]:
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


def document_bpe(spark: SparkSession, table_root: str) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary."""
    return bpe_round_trip(read_table(spark, table_root, "documents"), tokenizer_file("byte_bpe_50k.json"))
