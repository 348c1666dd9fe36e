"""Hashed character n-grams of words, for the trained text models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from supplyshare.llm.words import mixed


def ngram_buckets(words: Sequence[bytes], orders: Sequence[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's character n-grams, with its edges marked, and of the word itself.

    Returns the buckets of all words one after another, and for each word the
    position where its buckets start.  Every word has at least one bucket.
    """
    text = b"".join([b"\x02" + w + b"\x03" for w in words]).decode("utf-8", "replace")
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    first = np.flatnonzero(chars == 2)
    owner = np.cumsum(chars == 2) - 1
    codes = chars.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owners, hashes = [], []
    for order in orders:
        count = len(chars) - order + 1
        if count <= 0:
            continue
        gram = codes[:count].copy()
        for step in range(1, order):
            gram *= np.uint64(0x100000001B3)
            gram += codes[step : step + count]
        inside = np.flatnonzero(owner[:count] == owner[order - 1 :])
        owners.append(owner[inside])
        hashes.append(gram[inside])
    running = np.cumsum(codes * mixed(np.arange(len(chars)) - first[owner]), dtype=np.uint64)
    last = np.append(first[1:], len(chars)) - 1
    owners.append(np.arange(len(first)))
    hashes.append(running[last] - running[first])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    found = (mixed(np.concatenate(hashes)[order]) % np.uint64(buckets)).astype(np.int32)
    return found, np.searchsorted(owner[order], np.arange(len(first)))


def word_means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean per word of one value (or row of values) per n-gram."""
    if not len(starts):
        return values[:0].astype(np.float64)
    sizes = np.diff(np.append(starts, len(values)))
    totals = np.add.reduceat(values, starts, axis=0)
    return totals / (sizes if values.ndim == 1 else sizes[:, None])
