"""Words of Arrow text columns as numpy arrays.

Operators that look at every word of a corpus work on the text's bytes: a lookup
table says which bytes belong to words, and a word is known by a 64-bit
fingerprint of its bytes with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Each byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE = np.arange(256)
#: Bytes of words made of letters and digits; all characters beyond ASCII count as letters.
WORD = (_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | (((_BYTE | 32) >= 0x61) & ((_BYTE | 32) <= 0x7A))
#: Bytes of words that only ASCII white space separates.
NONSPACE = (_BYTE != 0x20) & ((_BYTE < 0x09) | (_BYTE > 0x0D))

_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


class Words(NamedTuple):
    """All words of some texts, in order."""

    first: np.ndarray  # index of each text's first word, then the number of all words
    start: np.ndarray  # offset of each word in ``data``
    size: np.ndarray  # its bytes
    hash: np.ndarray  # its fingerprint
    data: np.ndarray  # the texts' bytes, as they are


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, factor: int = _FACTOR) -> np.ndarray:
    """factor**0 to factor**(n-1), modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch with at most ``most`` bytes of text (or one row), with their texts.

    NULL texts become empty ones.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        past = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, past + most, "right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_binary column, and the offset of each row in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray = WORD) -> Words:
    """The words of every text; ``inside`` marks the bytes that belong to words.

    Works in blocks of about 1 MB, cut between words, so a very long text needs
    little more memory than its list of words.
    """
    data, rows = buffer(texts)
    found, at = [], 0
    while at < data.size:
        to = _cut(data, rows, at + _BLOCK, inside)
        found.append(_block(data, rows, at, to, inside))
        at = to
    if not found:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    start, size, fingerprint = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(np.searchsorted(start, rows), start, size, fingerprint, data)


def blocks(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """The bounds of blocks of about 1 MB that cut no word of letters and digits."""
    at = 0
    while at < data.size:
        to = _cut(data, rows, at + _BLOCK, WORD)
        yield at, to
        at = to


def _cut(data: np.ndarray, rows: np.ndarray, near: int, inside: np.ndarray) -> int:
    """The first place from ``near`` on where no word continues."""
    step = 1 << 10
    while near < data.size:
        next_row = rows[np.searchsorted(rows, near)]
        outside = np.flatnonzero(~inside[data[near : near + step]])
        if outside.size or next_row < near + step:
            return int(min(next_row, near + outside[0] if outside.size else next_row))
        near, step = near + step, 2 * step
    return data.size


def _block(data: np.ndarray, rows: np.ndarray, at: int, to: int, inside: np.ndarray) -> tuple:
    lower = LOWER[data[at:to]]
    mask = inside[lower]
    begins = mask.copy()
    begins[1:] &= ~mask[:-1]
    heads = rows[slice(*np.searchsorted(rows, [at, to]))] - at
    begins[heads] = mask[heads]
    start = np.flatnonzero(begins)
    if not start.size:
        return start, start, np.zeros(0, np.uint64)
    body = np.flatnonzero(mask)
    first = np.searchsorted(body, start)
    size = np.diff(np.append(first, body.size))
    place = np.arange(body.size) - np.repeat(first, size)
    values = (lower[body].astype(np.uint64) + np.uint64(1)) * powers(int(size.max()))[place]
    return start + at, size, mix(np.add.reduceat(values, first) + size.astype(np.uint64))
