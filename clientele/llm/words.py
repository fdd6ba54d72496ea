"""Vectorised word splitting and hashing over Arrow string columns.

Both kinds of word used here are decided byte by byte in UTF-8: every byte of
a non-ASCII character is 0x80 or more and belongs to a word. So a whole column
is split and hashed with a few NumPy passes over its buffer, without a Python
object per word. Equal words have equal 64-bit hashes; unequal words collide
with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: Runs of anything but ASCII white space.
SPACED = ~_SPACES
#: Runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_LOWER >= 0x61) & (_LOWER <= 0x7A))
)

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_FOLDED_VALUES = _VALUES[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, _SEGMENT + 1), _powers(_UNBASE, _SEGMENT + 1)


@dataclass
class Words:
    """The words of a block of texts; those of text i are bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes (one text at least), each with its first row."""
    ends = offsets(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], kind)
    return raw[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts."""
    at = offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    if buffer is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(buffer, np.uint8)[at[0] : at[-1]], at - at[0]


def split(texts: pa.Array, kind: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Words of every text; a null text has none. ``fold`` ignores the case of A-Z."""
    first, at, data, last = edges(texts.fill_null("") if texts.null_count else texts, kind)
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, at, start, end, np.searchsorted(start, at), hash_spans(data, start, end, fold))


def edges(texts: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flags for the first byte of words, where texts start, the bytes, and flags for the last byte."""
    data, at = raw_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = at[:-1][at[:-1] < at[1:]]  # a word never reaches into the next text
    first[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    last[edges] = inside[edges]
    return first, at, data, last


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """A hash for each stretch of bytes; both bounds must be ascending."""
    values = _FOLDED_VALUES if fold else _VALUES
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _SEGMENT, "right")))
        n = int(end[j - 1] - low)
        up, down = _POWERS if n <= _SEGMENT else (_powers(_BASE, n + 1), _powers(_UNBASE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[low : low + n]] * up[:n], dtype=np.uint64, out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words of the whole block."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)


def count(texts: pa.Array, kind: np.ndarray = SPACED) -> np.ndarray:
    """The number of words of every text; a null text has none."""
    start, at = edges(texts.fill_null("") if texts.null_count else texts, kind)[:2]
    return np.diff(np.searchsorted(np.flatnonzero(start), at))
