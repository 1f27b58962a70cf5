"""Hashes of words and of runs of words, computed over whole texts with numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20_231).integers(0, 2**64, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64, for texts of up to ``size`` bytes."""
    bases = np.full(size + 1, BASE, dtype=np.uint64), np.full(size + 1, pow(BASE, -1, 2**64), dtype=np.uint64)
    for powers in bases:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return bases


def coded_texts(texts: pd.Series) -> tuple[list[bytes], tuple[np.ndarray, np.ndarray]]:
    """Texts as UTF-8 with A-Z lower-cased, and the powers that hash them; null is empty."""
    coded = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    return coded, byte_powers(max(map(len, coded), default=0))


def word_hashes(coded: bytes, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each word; words are separated by ASCII white space."""
    data = np.frombuffer(coded, dtype=np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[0][:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers[1][starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words."""
    count = max(len(words) - length + 1, 0)
    runs = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        runs = runs * np.uint64(BASE) + words[k:k + count]
    return mix(runs)
