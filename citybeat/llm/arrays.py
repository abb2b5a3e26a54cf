"""Numpy arrays as compressed table cells."""

from __future__ import annotations

import pickle

import zstandard


def pack(**arrays) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(arrays, protocol=5))


def unpack(data: bytes) -> dict:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))
