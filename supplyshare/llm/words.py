"""Words of many texts as integer codes, so that NumPy can work on whole blocks of texts at once.

Texts are handled as UTF-8 bytes.  ``bytes.split`` cuts at ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return) only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled together in one step of a task; a single longer text makes a block of its own.
BLOCK_BYTES = 24 << 20

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# ASCII letters (case folded), digits and everything beyond ASCII make words.
_TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, in lower case as far as ASCII goes."""
    return text.translate(_TO_WORDS).split()


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches cut into row runs of bounded text volume, with the texts as bytes (null: empty)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).cast(pa.large_binary())
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + block_bytes, "right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


class WordBlock:
    """The words of a block of texts: distinct ``words``, one code per word occurrence, and text ends.

    Text ``i`` holds ``codes[starts[i]:ends[i]]``.
    """

    def __init__(self, texts: Iterable, split: Callable[..., list] = bytes.split):
        index: defaultdict = defaultdict()
        index.default_factory = index.__len__
        parts, counts = [], []
        for text in texts:
            found = split(text)
            counts.append(len(found))
            if found:
                parts.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
        self.words = list(index)
        self.codes = np.concatenate(parts) if parts else np.empty(0, np.int32)
        self.counts = np.array(counts, np.int64)
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value per word occurrence."""
        return span_totals(values, self.starts, self.ends)

    def text_numbers(self) -> np.ndarray:
        """For each word occurrence, the position of its text in the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def span_totals(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each span."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return running[ends] - running[starts]


def mixed(values: np.ndarray) -> np.ndarray:
    """Integers scrambled to well-spread unsigned 64-bit hashes."""
    h = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, order included."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for step in range(1, length):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[step : step + count]
    return mixed(total)


def stable_hashes(block: WordBlock) -> np.ndarray:
    """A 64-bit hash of each word occurrence that is the same in every block."""
    return word_hashes(block.words)[block.codes]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word that depends on nothing else."""
    if not words:
        return np.empty(0, np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = 8
    padded = np.frombuffer(b"".join([w + bytes(-len(w) % width) for w in words]), np.uint64)
    pieces = -(-sizes // width)
    starts = np.cumsum(pieces) - pieces
    place = np.arange(len(padded)) - np.repeat(starts, pieces)
    spread = run_hashes(padded, 1) * run_hashes(place.astype(np.uint64) * np.uint64(2) + np.uint64(1), 1)
    totals = np.add.reduceat(spread, starts) + sizes.astype(np.uint64)
    return run_hashes(totals, 1)
