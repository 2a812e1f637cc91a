"""SuperMinHash signatures: one correlated rank per element and slot, with early stopping.

Every element walks through all slots in an order of its own.  At its step
``j`` it offers the value ``j + r`` with a random ``r`` in [0, 1).  A slot keeps
the smallest offer.  Because an element offers its small values to different
slots, the slots depend on each other in a way that lowers the variance of the
similarity estimate below that of plain MinHash.  Once every slot of a set
holds a value below ``j``, later steps cannot change it and the set is done;
sets much larger than the number of slots need two or three steps.

The order of an element is ``(a + j * b) mod SLOTS`` with a prime number of
slots, so any two steps of an element hit each pair of different slots with
equal chance, as in a random permutation.
"""

from __future__ import annotations

import numpy as np

from mobiflow.llm.words import mix

SLOTS = 127
_U = np.uint64


def signatures(elements: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Signature of every row's set of 64-bit elements: ``rows`` x ``SLOTS`` values; all ones for empty sets."""
    best = np.full(rows * SLOTS, 0xFFFFFFFF, np.uint32)
    slot = (mix(elements ^ _U(0xA5A5A5A5)) % _U(SLOTS)).astype(np.int64)
    stride = (mix(elements ^ _U(0x5A5A5A5A)) % _U(SLOTS - 1)).astype(np.int64) + 1
    for step in range(SLOTS):
        rank = (mix(elements + _U(step * 0x9E3779B97F4A7C15 % 2**64)) >> _U(40)).astype(np.uint32) | np.uint32(step << 24)
        np.minimum.at(best, row * SLOTS + slot, rank)
        unfinished = (best.reshape(rows, SLOTS).max(axis=1) >= np.uint32((step + 1) << 24))[row]
        if not unfinished.any():
            break
        elements, row, stride = elements[unfinished], row[unfinished], stride[unfinished]
        slot = (slot[unfinished] + stride) % SLOTS
    return best.reshape(rows, SLOTS)


def band_keys(signature: np.ndarray, bands: int, size: int) -> np.ndarray:
    """One 64-bit key per row and band of ``size`` slots; equal only where the whole band agrees."""
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(size):
        out = mix(out) + signature[:, i:bands * size:size].astype(np.uint64)
    return mix(out).view(np.int64)
