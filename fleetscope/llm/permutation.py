"""Keyed pseudorandom permutations of 0 to n-1: a Feistel network with cycle-walking."""

from __future__ import annotations

import numpy as np

from .arrays import mix64

ROUNDS = 6


def _round_keys(key: int) -> list[np.uint64]:
    seed = np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64))
    return list(mix64(mix64(seed)))


def _walk(values: np.ndarray, n: int, key: int, forward: bool) -> np.ndarray:
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _round_keys(key)
    out = np.array(values, np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # a value that leaves the range is mapped on until it is back inside
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys if forward else reversed(keys):
            if forward:
                left, right = right, left ^ (mix64(right + k) & mask)
            else:
                left, right = right ^ (mix64(left + k) & mask), left
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permute(values: np.ndarray, n: int, key: int) -> np.ndarray:
    """Map each of ``values``, all in 0 to n-1, to its place under the permutation that ``key`` names."""
    return _walk(values, n, key, True)


def unpermute(places: np.ndarray, n: int, key: int) -> np.ndarray:
    """The inverse of ``permute``."""
    return _walk(places, n, key, False)
