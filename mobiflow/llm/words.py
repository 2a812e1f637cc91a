"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of word bytes.  Its hash is a polynomial over its bytes, read
from running sums over the UTF-8 buffer, so that a batch of texts costs a few
NumPy passes.  Equal words have equal hashes in every task and run.  Different
words share a hash with a chance of about one in 2**64 per pair; callers for
which that matters compare the words themselves after a hit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What stands between words, as patterns for Spark's ``split``: white space, or (in lower-case texts) all ASCII
# characters but letters and digits.
SPACE = r"[\x20\x09-\x0D]+"
LETTER_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PIECE = 1 << 20  # bytes hashed at a time; working memory is about 40 times this
CHUNK = 4 << 20  # bytes of whole texts handed out together; a longer text comes alone

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _values(is_word: np.ndarray, lower: bool) -> np.ndarray:
    """A random-looking 64-bit value for every word byte, 0 for bytes between words."""
    byte = _LOWER if lower else np.arange(256, dtype=np.uint8)
    return np.where(is_word, mix(byte.astype(np.uint64) + _U(0x1234567)) | _U(1), _U(0))


_BYTES = np.arange(256)
_SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_LETTER = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
_LETTER_FOLDED = _LETTER | ((_BYTES >= 65) & (_BYTES <= 90))

SPACED = _values(_SPACED, lower=False)  # runs without white space, as they are
SPACED_FOLDED = _values(_SPACED, lower=True)  # the same after A-Z became a-z
LETTERS_FOLDED = _values(_LETTER_FOLDED, lower=True)  # letters, digits and all other non-ASCII characters, after A-Z became a-z
LINES = _values(_BYTES != 10, lower=False)  # whole lines as one "word" each


@dataclass
class Words:
    """Words of some rows in order: their hashes, byte spans and rows, and the number of words of every row."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    counts: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words of one row, and the index of each window's first word."""
        if len(self.hashes) < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        n = len(self.hashes) - size + 1
        out = np.full(n, size, np.uint64)
        for i in range(size):
            out = out * _U(_BASE) + self.hashes[i:i + n]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        return mix(out[at]), at


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows in them; null rows are empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def texts_of(data: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The rows ``data[bounds[i]:bounds[i + 1]]`` as strings."""
    raw, start = data[bounds[0]:bounds[-1]].tobytes(), bounds[0]
    return [raw[a - start:b - start].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def chunks(offsets: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of a single longer row."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


def words_of(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> Words:
    """Words of the rows ``data[bounds[i]:bounds[i + 1]]``; ``values`` is one of the byte tables above."""
    rows = len(bounds) - 1
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    if len(data) == 0:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none, np.zeros(rows, np.int64))
    is_word = (values != 0)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = is_word.copy(), is_word.copy()
    first[1:] &= ~is_word[:-1] | edge[1:-1]
    last[:-1] &= ~is_word[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        k = int(np.searchsorted(end, a + PIECE, "right"))
        if k <= i:  # one word longer than a piece
            digest = hashlib.blake2b(digest_size=8)
            for at in range(a, end[i], PIECE):
                digest.update(values[data[at:min(at + PIECE, end[i])]].tobytes())
            hashes[i] = int.from_bytes(digest.digest(), "little")
            i += 1
            continue
        sums = np.zeros(end[k - 1] - a + 1, np.uint64)
        np.cumsum(values[data[a:end[k - 1]]] * _POWERS[:end[k - 1] - a], out=sums[1:])
        hashes[i:k] = (sums[end[i:k] - a] - sums[start[i:k] - a]) * _INVERSES[start[i:k] - a]
        i = k
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(mix(hashes), start, end, row, np.bincount(row, minlength=rows))
