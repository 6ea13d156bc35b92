"""Whole texts as flat numpy arrays: words, their hashes and word shingles, without per-word Python.

Operators stream Arrow batches through these helpers inside ``mapInArrow`` tasks. A batch is cut
into slices of a few megabytes, so memory stays bounded however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS = 64
_PREFIX_BYTES = 5

_byte = np.arange(256)
_is_word = ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
_lower = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each (place in the word, lower-cased byte); a word's hash is their sum.
_VALUES = mix((np.arange(_POSITIONS)[:, None] * 256 + _lower[None, :] + 1).astype(np.uint64) * _GOLDEN).ravel()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and the n + 1 offsets between them; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``size`` bytes, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of a slice in text order: row, place of the first byte, end, hash and hash of the first bytes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefix: np.ndarray


def words(data: np.ndarray, at: np.ndarray) -> Words:
    """Runs of ASCII letters, digits and non-ASCII bytes; hashes ignore the case of ASCII letters."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    row = np.searchsorted(at, first, "right") - 1
    if not len(first):
        none = np.zeros(0, np.uint64)
        return Words(row, first, last, none, none)
    length = last - first
    ends = np.cumsum(length)
    place = np.arange(ends[-1]) - np.repeat(ends - length, length)
    value = _VALUES[(place & (_POSITIONS - 1)) * 256 + data[np.repeat(first, length) + place]]
    begin = ends - length
    full = np.add.reduceat(value, begin)
    value[place >= _PREFIX_BYTES] = 0
    return Words(row, first, last, mix(full + length.astype(np.uint64) * _GOLDEN), mix(np.add.reduceat(value, begin)))


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a text with fewer words has one shingle of them all."""
    n = len(hashes)
    if not n:
        return row, hashes
    total = np.zeros(n, np.uint64)
    shift = (np.arange(1, size + 1).astype(np.uint64)) * _GOLDEN
    for k in range(min(size, n)):  # words beyond the end of the text add nothing
        same = np.zeros(n, bool)
        same[: n - k] = row[k:] == row[: n - k]
        total[: n - k] += np.where(same[: n - k], mix(hashes[k:] + shift[k]), 0)
    whole = np.zeros(n, bool)
    whole[: max(0, n - size + 1)] = row[size - 1 :] == row[: max(0, n - size + 1)]
    whole |= np.r_[True, row[1:] != row[:-1]]
    return row[whole], mix(total[whole])


def cells(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle occurrence, where the k-th one of a text differs from its first.

    Sets of cells compare as weighted sets do: their overlap is the sum of the smaller counts.
    Rows must be below 2**20; the hash keeps 44 bits.
    """
    key = np.sort((row.astype(np.uint64) << np.uint64(44)) | (shingle >> np.uint64(20)))
    if not len(key):
        return row, key
    fresh = np.r_[True, key[1:] != key[:-1]]
    begin = np.flatnonzero(fresh)
    nth = np.arange(len(key)) - np.repeat(begin, np.diff(np.r_[begin, len(key)]))
    value = (key & np.uint64((1 << 44) - 1)) + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (key >> np.uint64(44)).astype(np.int64), mix(value * _GOLDEN)
