"""The languages of each document and their shares, by expectation maximisation.

A document is read as short runs of words.  Character trigram counts per
language give each run a likelihood in every language.  Expectation
maximisation then finds the language shares under which the runs are likeliest.
Of the nested language sets (the likeliest one, two, three languages), the one
with the best likelihood after a penalty per language is kept, so a few odd
words don't make a document multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from supplyshare.llm.subwords import ngram_buckets
from supplyshare.llm.words import WordBlock, text_blocks

BUCKETS = 2**16
TRAINING_ROWS = 4000
RUN_WORDS = 8
MOST_LANGUAGES = 3
ROUNDS = 8
UNKNOWN = "und"

# Letters (case folded as far as ASCII goes) and everything beyond ASCII make words.
_TO_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def _words(text: bytes) -> list[bytes]:
    return text.translate(_TO_LETTERS).split()


def _has_letter(word: bytes) -> bool:
    return word[0] < 128 or any(map(str.isalpha, word.decode()))


def _mixture(likelihoods: np.ndarray, first: np.ndarray, run_text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares per text and the log-likelihood under them, using only the ``allowed`` languages."""
    highest = likelihoods.max(axis=1, keepdims=True)
    relative = np.exp(likelihoods - highest)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    runs = np.diff(np.append(first, len(run_text)))[:, None]
    for _ in range(ROUNDS):
        joint = relative * shares[run_text] + 1e-300
        shares = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first) / runs * allowed
        shares /= shares.sum(axis=1, keepdims=True)
    total = np.log((relative * shares[run_text]).sum(axis=1) + 1e-300) + highest[:, 0]
    return shares, np.add.reduceat(total, first)


@dataclass
class LanguageModel:
    """Languages in order of their names, and the log-probability of each hashed trigram in each of them."""

    languages: list[str]
    trigrams: np.ndarray

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Share of each language in each text; all zero where the text has no letter."""
        found = np.zeros((len(texts), len(self.languages)))
        block = WordBlock(texts, _words)
        if not block.words or not self.languages:
            return found
        lettered = np.fromiter(map(_has_letter, block.words), bool, len(block.words))
        grams, starts = ngram_buckets(block.words, (3,), BUCKETS)
        word = np.add.reduceat(self.trigrams[grams], starts, axis=0) * lettered[:, None]
        known = np.flatnonzero(block.totals(lettered[block.codes]) > 0)
        counts = -(-block.counts[known] // RUN_WORDS)
        first = np.cumsum(counts) - counts
        run_text = np.repeat(np.arange(len(known)), counts)
        if not len(known):
            return found
        starts = block.starts[known][run_text] + RUN_WORDS * (np.arange(len(run_text)) - first[run_text])
        # Texts without letters lie between the runs; they get a run of their own that is dropped again.
        ends = np.minimum(starts + RUN_WORDS, block.ends[known][run_text])
        edges = np.unique(np.concatenate([starts, ends[ends < len(block.codes)]]))
        likelihoods = np.add.reduceat(word[block.codes], edges)[np.searchsorted(edges, starts)].astype(np.float64)
        found[known] = self._chosen(likelihoods, first, run_text, counts)
        return found

    def _chosen(self, likelihoods: np.ndarray, first: np.ndarray, run_text: np.ndarray, runs: np.ndarray) -> np.ndarray:
        alone = np.add.reduceat(likelihoods, first)
        full, _ = _mixture(likelihoods, first, run_text, np.ones_like(alone))
        # A single language is the one that explains the whole text best; more are added by their share.
        preference = full + 10 * (alone == alone.max(axis=1, keepdims=True))
        rank = np.argsort(np.argsort(-preference, axis=1, kind="stable"), axis=1)
        certainty = np.exp(alone - alone.max(axis=1, keepdims=True))
        best, value = (rank == 0) / certainty.sum(axis=1, keepdims=True), alone.max(axis=1)
        for size in range(2, min(MOST_LANGUAGES, len(self.languages)) + 1):
            shares, total = _mixture(likelihoods, first, run_text, (rank < size).astype(np.float64))
            penalised = total - (size - 1) * (np.log(runs) + 5)
            better = penalised > value
            best[better], value = shares[better], np.maximum(value, penalised)
        return best


def fit(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Count hashed character trigrams per language; each language weighs the same."""
    names = sorted(set(languages))
    counts = np.zeros((BUCKETS, len(names)))
    for k, name in enumerate(names):
        block = WordBlock([t for t, at in zip(texts, languages, strict=True) if at == name], _words)
        if block.words:
            grams, starts = ngram_buckets(block.words, (3,), BUCKETS)
            often = np.bincount(block.codes, minlength=len(block.words))
            counts[:, k] = np.bincount(grams, np.repeat(often, np.diff(np.append(starts, len(grams)))), BUCKETS)
    return LanguageModel(names, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32))


def fit_on(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on about ``rows`` documents with a ``lang``, in equal parts per language, picked by a hash of their id.

    Languages are counted over all rows, so a rare one is never missed.
    """
    usable = documents.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    counted = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.lit(float(rows)) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) / F.col("_rows")
    picked = usable.join(F.broadcast(counted.withColumn("_share", share)), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    )
    found = picked.select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    return fit([t.encode() for t in found["text"].to_pylist()], found["lang"].to_pylist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each text, its share from 0 to 1, and the shares of all languages found.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``lang_shares`` (a map).
    A null text, or one without letters, gives ``und``, 0 and an empty map.
    Other columns are ignored; repeated rows are treated one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            shares = model.shares(texts)
            top = shares.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
            score = shares.max(axis=1, initial=0)
            names = [model.languages[k] if s > 0 else UNKNOWN for k, s in zip(top, score, strict=True)]
            parts = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row > 0.005)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names), pa.array(np.minimum(score, 1.0)), pa.array(parts, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "lang_shares"],
            )

    shares = StructField("lang_shares", MapType(StringType(), DoubleType()))
    return documents.select("doc_id", "text").mapInArrow(
        run, StructType([documents.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()), shares])
    )
