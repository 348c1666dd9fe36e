"""Quality rules for documents: counts that reject outright, then a trained classifier.

The classifier is a logistic regression over hashed character n-grams, words
and word pairs, averaged over the text.  It is trained on labelled rows; its
probabilities are calibrated on labelled rows kept out of the training, and a
fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from supplyshare.llm.fitting import Adam, calibration, sigmoid
from supplyshare.llm.samples import labelled_texts
from supplyshare.llm.subwords import ngram_buckets, word_means
from supplyshare.llm.words import WordBlock, mixed, run_hashes, span_totals, text_blocks

ORDERS = (1, 2, 3)
BUCKETS = 2**18
STEPS = 80
DECAY = 0.01
TRAINING_ROWS = 3000
CALIBRATION_SHARE = 5

LEAST_WORDS = 20
LARGEST_REPEAT_PERCENT = 30
LEAST_PROBABILITY = 0.5
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"

# Texts judged at once; the counts of their words and n-grams take many times that memory.
JUDGED_BYTES = 6 << 20


def repeated_words(block: WordBlock, length: int = REPEAT_WORDS) -> np.ndarray:
    """Per text, the words inside runs of ``length`` words that occur more than once in that text."""
    totals = np.zeros(len(block.counts), np.int64)
    if len(block.codes) < length:
        return totals
    owner = block.text_numbers()
    hashes = run_hashes(mixed(np.arange(len(block.words)))[block.codes], length)
    hashes ^= mixed(owner[: len(hashes)] + (1 << 40))
    inside = np.flatnonzero(owner[: len(hashes)] == owner[length - 1 :])
    hashes = hashes[inside]
    ranked = np.sort(hashes)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return totals
    near = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    starts = inside[twice[near] == hashes]
    edges = np.zeros(len(block.codes) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + length, 1)
    return block.totals(np.cumsum(edges)[:-1] > 0)


def counts(texts: list[bytes], block: WordBlock) -> dict[str, np.ndarray]:
    """The counts that the rules use, per text; ``block`` holds the texts split at ASCII white space."""
    characters = np.fromiter((len(w.decode()) for w in block.words), np.int64, len(block.words))
    lines = [[line for line in t.split(b"\n") if line and not line.isspace()] for t in texts]
    return {
        "n_words": block.counts,
        "word_chars": block.totals(characters[block.codes]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated_words(block),
    }


class _Features:
    """Hashed features of a block of texts: n-grams per distinct word, and a bucket per pair of neighbours."""

    def __init__(self, block: WordBlock):
        self.block = block
        self.grams, self.starts = ngram_buckets(block.words, ORDERS, BUCKETS) if block.words else (np.empty(0, np.int32), np.empty(0, np.int64))
        self.sizes = np.diff(np.append(self.starts, len(self.grams)))
        word = np.zeros(len(block.words), np.uint64)
        if block.words:
            # The last bucket of a word is that of the word itself.
            word = mixed(self.grams[np.append(self.starts[1:], len(self.grams)) - 1])
        self.pairs = (run_hashes(word[block.codes], 2) % np.uint64(BUCKETS)).astype(np.int64)
        self.pair_ends = np.maximum(block.starts, block.ends - 1)
        self.words = np.maximum(1, block.counts)

    def logits(self, grams: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        if not self.block.words:
            return np.zeros(len(self.words))
        words = word_means(grams[self.grams], self.starts)[self.block.codes]
        return (self.block.totals(words) + span_totals(pairs[self.pairs], *np.minimum([self.block.starts, self.pair_ends], len(self.pairs)))) / self.words

    def gradients(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token = np.repeat(errors / self.words, self.block.counts)
        word = np.bincount(self.block.codes, token, len(self.block.words)) / self.sizes
        pair = token[: len(self.pairs)].copy()
        pair[self.pair_ends[(self.pair_ends < len(pair)) & (self.block.counts > 0)]] = 0
        return np.bincount(self.grams, np.repeat(word, self.sizes), BUCKETS), np.bincount(self.pairs, pair, BUCKETS)


@dataclass
class QualityModel:
    """Weights per hashed n-gram and word pair, and the line that calibrates their sum."""

    grams: np.ndarray
    pairs: np.ndarray
    slope: float
    offset: float

    def score(self, block: WordBlock) -> np.ndarray:
        """Calibrated probability per text that its quality label is 1."""
        return sigmoid(_Features(block).logits(self.grams, self.pairs) * self.slope + self.offset)


def fit(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Train on labelled texts, keeping every fifth one for calibration; without any, every text passes."""
    y = np.array(labels, np.float64)
    kept_out = np.arange(len(y)) % CALIBRATION_SHARE == 0
    grams, pairs, bias = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(1)
    training = _Features(WordBlock([t for t, out in zip(texts, kept_out, strict=True) if not out]))
    if not training.block.words:
        return QualityModel(grams, pairs, 1.0, 1.0)
    steps, target = Adam([grams, pairs, bias], 0.1), y[~kept_out]
    for _ in range(STEPS):
        errors = (sigmoid(training.logits(grams, pairs) + bias) - target) / len(target)
        steps.update([*training.gradients(errors), np.array([errors.sum()])])
        grams *= 1 - DECAY
        pairs *= 1 - DECAY
    held = _Features(WordBlock([t for t, out in zip(texts, kept_out, strict=True) if out]))
    slope, offset = calibration(held.logits(grams, pairs) + bias, y[kept_out])
    return QualityModel(grams.astype(np.float32), pairs.astype(np.float32), slope, offset + slope * float(bias[0]))


def fit_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` documents with a ``quality`` label (1 or 0), picked by a hash of their id."""
    return fit(*labelled_texts(documents, labels, "quality", rows))


def judge(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Counts, the calibrated probability of good quality, and the verdict for each row of ``documents``.

    Returns ``doc_id``, the counts of :func:`counts`, ``base_failed``,
    ``probability`` and ``kept``.  A null or empty text has no words and fails.
    Other columns are ignored; repeated rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=JUDGED_BYTES):
            block = WordBlock(texts)
            found = counts(texts, block)
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > LARGEST_REPEAT_PERCENT * found["n_words"])
            probability = model.score(block)
            columns = found | {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= LEAST_PROBABILITY)}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], names=["doc_id", *columns])

    whole = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [documents.schema["doc_id"], *(StructField(n, LongType()) for n in whole)]
    fields += [StructField("base_failed", BooleanType()), StructField("probability", DoubleType()), StructField("kept", BooleanType())]
    return documents.select("doc_id", "text").mapInArrow(run, StructType(fields))
