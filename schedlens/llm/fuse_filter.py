"""Static binary fuse filters over 64-bit keys, built and probed with numpy.

A filter answers "is this key in the set" with no false negatives and about one false
positive in 256, from roughly 9 bits a key.  Each key owns three cells, one in each of
three neighbouring segments; the cells' bytes XOR to the key's fingerprint.
"""

from __future__ import annotations

import math

import numpy as np

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h ^= h >> np.uint64(33)
    h *= _M1
    h ^= h >> np.uint64(33)
    h *= _M2
    return h ^ (h >> np.uint64(33))


def _cells(h: np.ndarray, length: int, starts: int) -> list[np.ndarray]:
    first = ((h >> np.uint64(32)) * np.uint64(starts * length) >> np.uint64(32)).astype(np.int64)
    second = (first + length) ^ ((h >> np.uint64(18)).astype(np.int64) & (length - 1))
    third = (first + 2 * length) ^ (h.astype(np.int64) & (length - 1))
    return [first, second, third]


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """``seed, segment length, number of starting segments, cells`` of a filter holding ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 2 ** min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    starts = max(1, math.ceil(n * factor / length) - 2)
    for seed in range(1, 200):
        h = _mixed(keys, seed)
        cells = _cells(h, length, starts)
        size = (starts + 2) * length
        count = sum(np.bincount(c, minlength=size) for c in cells)
        held = np.zeros(size, np.int64)  # XOR of the places of the keys in a cell
        for c in cells:
            np.bitwise_xor.at(held, c, np.arange(n))
        # Peel: a key alone in a cell can be settled last by that cell.
        order, lone = [], np.flatnonzero(count == 1)
        while len(lone):
            key, at = np.unique(held[lone], return_index=True)
            order.append((key, lone[at]))
            touched = [c[key] for c in cells]
            for c in touched:
                np.subtract.at(count, c, 1)
                np.bitwise_xor.at(held, c, key)
            near = np.unique(np.concatenate(touched))
            lone = near[count[near] == 1]
        if sum(len(k) for k, _ in order) == n:
            table, prints = np.zeros(size, np.uint8), _fingerprints(h)
            for key, own in reversed(order):
                table[own] = 0
                table[own] = prints[key] ^ table[cells[0][key]] ^ table[cells[1][key]] ^ table[cells[2][key]]
            return seed, length, starts, table.tobytes()
        if seed % 10 == 0:
            starts += 1 + starts // 8
    raise ValueError("no seed gives a filter")


def contains(keys: np.ndarray, seed: int, length: int, starts: int, cells: bytes) -> np.ndarray:
    """For each key whether it may be in the set; always true for keys that are."""
    h = _mixed(keys.astype(np.uint64), seed)
    table = np.frombuffer(cells, np.uint8)
    a, b, c = _cells(h, length, starts)
    return table[a] ^ table[b] ^ table[c] ^ _fingerprints(h) == 0
