"""CRC-32 of many byte strings and of their concatenations, in whole NumPy columns."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

_LONG = 64  # longer strings are summed one by one


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)  # the standard polynomial, reversed
    return table


_TABLE = _byte_table()


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:end[i]]`` for every i, none of them empty."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    first = int(np.searchsorted(-length[order], -_LONG))  # these are longer
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    rest, at, left = order[first:], start[order[first:]], length[order[first:]]
    active = state[first:]
    for k in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -k))  # strings with a byte at k stand first
        active[:n] = _TABLE[(active[:n] ^ data[at[:n] + k]) & 0xFF] ^ (active[:n] >> 8)
    out = np.empty(len(start), np.uint32)
    out[rest] = ~active
    for i in order[:first]:
        out[i] = zlib.crc32(data[start[i]:end[i]])
    return out


@lru_cache(maxsize=4096)
def _shift(length: int) -> np.ndarray:
    """How a checksum changes when ``length`` bytes follow: one table for each of its four bytes."""
    column = np.array([1 << i for i in range(32)], np.uint32)  # images of the single bits
    step, n = column, length
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)  # one byte of zeros
    while n:
        if n & 1:
            column = _apply(step, column)
        step, n = _apply(step, step), n >> 1
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        has = (np.arange(256) >> bit & 1).astype(bool)
        for byte in range(4):
            tables[byte, has] ^= column[8 * byte + bit]
    return tables


def _apply(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` under the linear map that sends bit i to ``images[i]``."""
    out = np.zeros(len(values), np.uint32)
    for bit in range(32):
        out ^= np.where(values >> np.uint32(bit) & 1, images[bit], np.uint32(0))
    return out


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two strings one after the other, from the checksum of each and the length of the second."""
    lengths, which = np.unique(length, return_inverse=True)
    if len(lengths) == 0:
        return second
    tables = np.stack([_shift(int(n)) for n in lengths])
    out = second.copy()
    for byte in range(4):
        out ^= tables[which, byte, first >> np.uint32(8 * byte) & np.uint32(255)]
    return out
