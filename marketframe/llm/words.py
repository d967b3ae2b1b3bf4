"""Hashes of the words of a text and of its word windows.

Words are what stands between spaces, tabs and line breaks (the ASCII ones).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # bytes are split at ASCII white space alone


def lower_words(text: str | None) -> list[bytes]:
    """The words with A-Z, and nothing else, in lower case."""
    return (text or "").encode().lower().split()


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads each hash over all 64 bits anew."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def hash_words(words: list[bytes] | np.ndarray) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False) if len(words) else np.zeros(0, np.uint64)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, given the words' hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total = total * BASE + hashes[i : i + count]
    return mix(total)
