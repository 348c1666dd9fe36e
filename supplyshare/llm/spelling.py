"""Group the spelling variants of words, by a similarity join on asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  The longer of two words (the first in order, if they are equally
long) is cut into two disjoint chunks, its two ends; the other lists all its
runs of letters of that size with their places.  A single edit leaves one of the
chunks as it is and moves it by one place at most, so joining chunks with runs
whose places differ by one or less misses no pair; each pair is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyshare.llm.words import WordBlock, text_blocks
from supplyshare.sources.storage import stored

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5

# A word is a spelling of a near word that occurs at least this many times as often.
TIMES_AS_COMMON = 5

# One byte per character: letters (A-Z in lower case, and U+00C0 to U+00FF) stay, all else parts words.
_TO_LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 32 for c in range(256)).lower()


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of letters in a UTF-8 text, as Latin-1 bytes: one byte is one letter."""
    return text.decode().encode("latin-1", "replace").translate(_TO_LETTERS).split()


def _counts(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            block = WordBlock(texts, letter_runs)
            counts = np.bincount(block.codes, minlength=len(block.words))
            words = pa.array([w.decode("latin-1") for w in block.words], pa.string())
            found = pa.RecordBatch.from_arrays([words, pa.array(counts)], names=["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(words), least_letters))

    return run


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each ``word`` of at least ``least_letters`` letters occurs (``n``)."""
    return documents.select("text").mapInArrow(_counts(least_letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``a``, ``b``) that are one edit apart, each once; column ``word``, two letters at least."""
    sized = words.select("word", F.length("word").alias("size")).where("size > 1")
    # A word of size s has chunks of s // 2 letters; runs are listed for chunks of words as long or one letter longer.
    chunks = sized.select(F.col("word").alias("a"), "size", F.explode(F.expr("array(0, size - size div 2)")).alias("at")).withColumn(
        "piece", F.expr("substring(a, at + 1, size div 2)")
    )
    runs = (
        sized.select(F.col("word").alias("b"), F.col("size").alias("own"), F.explode(F.expr("array(size, size + 1)")).alias("size"))
        .select("b", "own", "size", F.explode(F.expr("sequence(0, own - size div 2)")).alias("place"))
        .withColumn("piece", F.expr("substring(b, place + 1, size div 2)"))
    )
    one_edit = F.levenshtein("a", "b", 1) == 1
    pairs = chunks.join(runs, ["size", "piece"]).where((F.abs(F.col("at") - F.col("place")) <= 1) & ((F.col("own") < F.col("size")) | (F.col("a") < F.col("b"))) & one_edit)
    return pairs.select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that the forms of each ``word`` lead to.

    Every round doubles the steps taken.  A form is several times as common as
    its word, so chains have no cycles and grow with the logarithm of the counts.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        following = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if following.where("moved").isEmpty():
            return following.select("word", "root")
        roots = following.select("word", "root")


def spelling_variants(documents: DataFrame, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """The common spelling of each word of six letters or more with at least ``least_occurrences``.

    ``documents`` needs ``text``; other columns are ignored.  A word is an
    unbroken run of the letters A to Z and U+00C0 to U+00FF, A to Z in lower
    case.  Returns ``word``, ``form`` (the near word with most occurrences, ties to
    the first in code-point order, if it has five times as many as the word;
    else null), ``root`` (where following the forms ends; the word itself
    without a form), ``n``, ``n_near`` (near words) and ``form_n`` (occurrences of
    the form).  Null and empty texts have no words; repeated rows count again.
    """
    words = stored(word_counts(documents).where(F.col("n") >= least_occurrences), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy("a").agg(
        F.count("b").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("b").alias("word"))).alias("top")
    )
    found = words.join(near.withColumnRenamed("a", "word"), "word", "left")
    common = -F.col("top.n") >= TIMES_AS_COMMON * F.col("n")
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("top.word")).alias("form"), F.when(common, -F.col("top.n")).alias("form_n")),
        "spellings",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
