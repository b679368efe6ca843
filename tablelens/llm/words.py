"""Words of whole texts as numpy arrays, so that a task works on millions of words at once.

A text column is read straight from its Arrow buffer.  Every word gets a
64-bit key computed from its bytes; keys of longer phrases are built from the
keys of their words.  Equal phrases always have equal keys; different ones
share a key with a chance of about one in 2**64 per pair compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

# Text of this many bytes is worked on at a time; numpy needs about forty times as much memory meanwhile.
PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words parted by ASCII white space.
NON_SPACE = ~_SPACE
#: Bytes of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_KEYS = np.random.default_rng(20240817).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words in text order: byte range, number of the text they stand in, and key."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each value in them (one more offset than values); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths.astype(np.int64)) // size)) + 1
        for at, until in zip([0, *cuts], [*cuts, batch.num_rows]):
            if until > at:
                yield batch.slice(at, until - at)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Every maximal run of ``word_bytes`` within one text."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(start):
        return Words(start, end, start, start.astype(np.uint64))
    length = end - start
    powers = np.full(int(length.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    at = np.flatnonzero(inside)
    place = at - np.repeat(start, length)
    firsts = np.concatenate([[0], np.cumsum(length)[:-1]])
    key = mix(np.add.reduceat(_BYTE_KEYS[data[at]] * powers[place], firsts))
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, key)


def phrase_keys(key: np.ndarray, width: int) -> np.ndarray:
    """Keys of all phrases of ``width`` consecutive words, by first word, across text ends too."""
    total, covered, power, block = None, 0, 1, key
    step = int(_STEP)
    while True:
        if width & power:
            if total is None:
                total = block
            else:
                factor = np.uint64(pow(step, power, 2**64))
                n = len(key) - covered - power + 1
                total = total[:max(n, 0)] * factor + block[covered: covered + max(n, 0)]
            covered += power
        if covered == width:
            return mix(total[:max(len(key) - width + 1, 0)])
        factor = np.uint64(pow(step, power, 2**64))
        block = block[:-power] * factor + block[power:] if len(block) > power else block[:0]
        power *= 2


def pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    if not count:
        return np.zeros(0, kind)
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)
