"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the embeddings of its character n-grams, so a misspelt
or inflected insult lies close to the ones seen in training.  The words of a
passage are averaged and a linear softmax tells toxic from clean.  Embeddings
and softmax are trained together.

A few insults would vanish in the average of a long text.  Texts are therefore
read as overlapping passages of a few words, and a text's logit is the mean of
its passages' logits, weighted towards the highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from supplyshare.llm.fitting import Adam, sigmoid
from supplyshare.llm.samples import texts_per_label
from supplyshare.llm.subwords import ngram_buckets, word_means
from supplyshare.llm.words import WordBlock, plain_words, span_totals, text_blocks

ORDERS = (4, 6, 8)
BUCKETS = 2**18
DIMENSIONS = 8
PASSAGE_WORDS = 2
FOCUS = 1.0
STEPS = 40
DECAY = 0.02
TRAINING_ROWS = 5000
# Words whose gradients are computed at once in training.
PART_WORDS = 200_000
# Distinct words whose n-grams are hashed at once.
PART_GRAM_WORDS = 20_000
# Texts scored at once; their passages take some 15 times as much memory.
BLOCK_BYTES = 4 << 20
# N-grams in a smaller share of the toxic training texts keep a zero embedding: they could only be memorised.
SMALLEST_SHARE = 0.03
LEAST_TEXTS = 5
# N-grams in a larger share of the clean training texts keep one too: they are what all texts are made of.
LARGEST_SHARE = 0.05


def _grams(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words in a row, and where each word's start; some words at a time, as hashing takes much memory."""
    found, starts, size = [], [], 0
    for first in range(0, len(words), PART_GRAM_WORDS):
        part, at = ngram_buckets(words[first : first + PART_GRAM_WORDS], ORDERS, buckets)
        found.append(part)
        starts.append(at + size)
        size += len(part)
    return np.concatenate(found), np.concatenate(starts)


@dataclass
class _Texts:
    """Some texts of a block: their word codes, and where each text starts and ends in them."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.ends - self.starts


def _parts(block: WordBlock) -> Iterator[tuple[slice, _Texts]]:
    """The texts of a block in parts of about ``PART_WORDS`` words."""
    first = 0
    while first < len(block.ends):
        start = block.starts[first]
        last = max(first + 1, int(np.searchsorted(block.ends, start + PART_WORDS, "right")))
        texts = slice(first, last)
        yield texts, _Texts(block.codes[start : block.ends[last - 1]], block.starts[texts] - start, block.ends[texts] - start)
        first = last


class _Passages:
    """Overlapping passages of the texts of a block; a text without words has one empty passage."""

    def __init__(self, block: WordBlock | _Texts):
        half = PASSAGE_WORDS // 2
        counts = np.maximum(1, -(-(block.counts - half) // half))
        self.first = np.cumsum(counts) - counts
        # There is about one passage for each word, so small types matter here.
        self.text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.starts = np.arange(len(self.text), dtype=np.int32)
        self.starts -= self.first.astype(np.int32)[self.text]
        self.starts *= half
        self.starts += block.starts.astype(np.int32)[self.text]
        self.ends = np.minimum(self.starts + np.int32(PASSAGE_WORDS), block.ends.astype(np.int32)[self.text])
        self.sizes = np.maximum(1, self.ends - self.starts).astype(np.uint8)

    def pooled(self, word_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A logit per text, and the weight of each passage in it."""
        logits = span_totals(word_scores, self.starts, self.ends) / self.sizes
        if not len(logits):
            return logits, logits
        highest = np.maximum.reduceat(logits, self.first)
        weights = np.exp(FOCUS * (logits - highest[self.text]))
        weights /= np.add.reduceat(weights, self.first)[self.text]
        return np.add.reduceat(weights * logits, self.first), weights


@dataclass
class ToxicityModel:
    """Per n-gram bucket its part of the log-odds, which is all that scoring needs of embeddings and softmax."""

    odds: np.ndarray
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets the base rate."""
        block = WordBlock(texts, plain_words)
        if not block.words:
            return np.full(len(texts), sigmoid(np.array(self.offset)))
        grams, starts = _grams(block.words, len(self.odds))
        words = word_means(self.odds[grams], starts)
        return sigmoid(_Passages(block).pooled(words[block.codes])[0] + self.offset)


def fit(texts: list[bytes], labels: list[int], shift: float = 0.0, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts; without words or labels to learn from, every score is the base rate.

    ``shift`` is added to all log-odds, for texts in which label 1 is more or less frequent than elsewhere.
    """
    y = np.array(labels, np.float64)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    offset = np.array([np.log(rate / (1 - rate))])
    block = WordBlock(texts, plain_words)
    if not block.words:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(offset[0]) + shift)
    grams, starts = _grams(block.words, BUCKETS)
    gram_share = 1 / np.diff(np.append(starts, len(grams)))
    gram_word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
    parts = [(texts, part, _Passages(part)) for texts, part in _parts(block)]
    # The texts, and the clean texts, that each word occurs in.
    found = np.zeros((2, len(block.words)))
    for texts, part, _ in parts:
        text, word = np.divmod(np.unique(np.repeat(np.arange(len(part.counts)), part.counts) * len(block.words) + part.codes), len(block.words))
        found += np.bincount(word, minlength=len(block.words)), np.bincount(word, y[texts][text] == 0, len(block.words))
    occurrence, clean = (np.bincount(grams, texts[gram_word], BUCKETS) for texts in found)
    least = max(LEAST_TEXTS, SMALLEST_SHARE * y.sum())
    # Only these n-grams get an embedding; all others are zero.
    telling = np.flatnonzero((occurrence - clean >= least) & (clean <= max(least, LARGEST_SHARE * (y == 0).sum())))
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.05, (BUCKETS, DIMENSIONS))[telling]
    softmax = random.normal(0, 0.3, (DIMENSIONS, 2))
    steps = Adam([embeddings, softmax, offset], 0.05)
    odds = np.zeros(BUCKETS, np.float32)
    for _ in range(STEPS):
        direction = softmax[:, 1] - softmax[:, 0]
        odds[telling] = embeddings @ direction
        words = word_means(odds[grams], starts)
        word, wrong = np.zeros(len(block.words)), 0.0
        for texts, part, passages in parts:
            logits, weights = passages.pooled(words[part.codes])
            error = (sigmoid(logits + offset) - y[texts]) / len(y)
            passage = error[passages.text] * weights / passages.sizes
            edges = np.bincount(passages.starts, passage, len(part.codes) + 1)
            edges -= np.bincount(passages.ends, passage, len(part.codes) + 1)
            word += np.bincount(part.codes, np.cumsum(edges, out=edges)[:-1], len(block.words))
            wrong += error.sum()
        word *= gram_share
        pull = np.bincount(grams, word[gram_word], BUCKETS)[telling]
        toward = pull @ embeddings
        steps.update([np.outer(pull, direction), np.stack([-toward, toward], axis=1), np.array([wrong])])
        embeddings *= 1 - DECAY
    odds[telling] = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(odds, float(offset[0]) + shift)


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` documents with a ``toxic`` label (1 or 0), picked by a hash of their id.

    Up to half of them are toxic, however rare those are.
    """
    return fit(*texts_per_label(documents, labels, "toxic", rows))


def toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add a ``column`` with the probability from 0 to 1 that the whole text is toxic.

    A null or empty text gets the base rate of the training rows.  Other
    columns are kept; an existing one of that name is replaced.
    """
    kept = documents.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
            yield batch.append_column(column, pa.array(model.score(texts), pa.float64()))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(column, DoubleType())]))
