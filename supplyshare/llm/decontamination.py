"""Find documents that repeat passages of benchmark items, by winnowing.

A *window* is a run of ten consecutive words of an item; an item of fewer
words is one window.  The fingerprint of a window is the smallest hash among
its five-word runs, so any document that repeats the window has the same
fingerprint at that place, and no shared window can be missed.  Fingerprints
of documents and items are joined, and a hit is extended to the whole window
by comparing its words.

The set of item fingerprints reaches the tasks as a bitmap of fixed size.  It
only spares the shuffle from fingerprints that no item has: with so many items
that the bitmap fills up, more rows are shuffled and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyshare.llm.bitmaps import key_bitmap, may_occur, without_ids
from supplyshare.llm.words import WordBlock, plain_words, run_hashes, stable_hashes, text_blocks
from supplyshare.sources.storage import stored

WINDOW_WORDS = 10
RUN_WORDS = 5

_WINDOW = "struct<print: bigint, start: bigint, length: int, words: string>"


def _fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words, the smallest hash of its shorter runs."""
    runs = run_hashes(hashes, min(RUN_WORDS, length))
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.int64)
    smallest = runs[:count].copy()
    for step in range(1, len(runs) - count + 1):
        np.minimum(smallest, runs[step : step + count], out=smallest)
    return smallest.view(np.int64)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        block = WordBlock(texts, plain_words)
        hashes = stable_hashes(block)
        rows: dict[str, list] = {"item_id": [], "print": [], "length": [], "words": []}
        for item, start, end in zip(batch.column("item_id").to_pylist(), block.starts, block.ends, strict=True):
            if start == end:
                continue
            length = min(WINDOW_WORDS, int(end - start))
            words = [block.words[c] for c in block.codes[start:end]]
            for k, value in enumerate(_fingerprints(hashes[start:end], length)):
                rows["item_id"].append(item)
                rows["print"].append(int(value))
                rows["length"].append(length)
                rows["words"].append(b" ".join(words[k : k + length]).decode())
        yield pa.RecordBatch.from_pydict(
            rows, pa.schema({"item_id": pa.string(), "print": pa.int64(), "length": pa.int32(), "words": pa.string()})
        )


def _suspects(cells: np.ndarray, lengths: list[int]):
    """A task function: per document its word count and the windows whose fingerprint may be an item's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            block = WordBlock(texts, plain_words)
            hashes = stable_hashes(block)
            owner = block.text_numbers()
            found: list[list[dict]] = [[] for _ in texts]
            for length in lengths:
                prints = _fingerprints(hashes, length)
                likely = np.flatnonzero(may_occur(cells, prints))
                likely = likely[owner[likely] == owner[likely + length - 1]]
                for k in likely.tolist():
                    words = b" ".join([block.words[c] for c in block.codes[k : k + length]]).decode("utf-8", "replace")
                    text = owner[k]
                    found[text].append({"print": int(prints[k]), "start": int(k - block.starts[text]), "length": length, "words": words})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(block.counts), pa.array(found, _FOUND)], names=["doc_id", "n_words", "found"]
            )

    return run


_FOUND = pa.list_(pa.struct([("print", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("words", pa.string())]))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of some benchmark item.

    ``documents`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id``
    and ``text``.  Other columns are ignored.  Returns one row per distinct
    ``doc_id``: ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``n_items`` and ``item_ids`` (the items with such windows, as
    text, sorted).  A null or empty text has no words and no hits; items
    without words, and items with a null id, are never reported.  Repeated
    rows of a document count once.
    """
    spark = documents.sparkSession
    windows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null").mapInArrow(
        _item_windows, "item_id string, print long, length int, words string"
    )
    lengths = [r["length"] for r in windows.select("length").distinct().sort("length").collect()]
    suspects = documents.select("doc_id", "text").mapInArrow(
        _suspects(key_bitmap(windows, "print"), lengths), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, found array<{_WINDOW}>"
    )
    window_ids = windows.select("print", "words").distinct().withColumn("window", F.xxhash64("words"))
    hits = (
        suspects.select("doc_id", "n_words", F.explode_outer("found").alias("at"))
        # Documents without suspects get keys of their own, so they spread over all partitions.
        .select("doc_id", "n_words", "at.start", "at.length", "at.words", F.coalesce("at.print", F.xxhash64("doc_id")).alias("print"))
        .join(window_ids, ["print", "words"], "left")
        .withColumn("span", F.when(F.col("window").isNotNull(), F.struct("start", "length")))
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("window")).alias("windows"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda had, span: F.struct(
            F.greatest(had["end"], span["start"] + span["length"]).alias("end"),
            (had["words"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(had["end"], span["start"]))).alias("words"),
        ),
    )["words"]
    # Documents that repeat the same passages share one set of windows, whose items are looked up once.
    found = stored(
        hits.select(
            "doc_id",
            "n_words",
            covered.alias("n_hit"),
            "windows",
            F.when(F.size("windows") > 0, F.sha2(F.concat_ws(",", "windows"), 256)).otherwise(F.col("doc_id").cast("string")).alias("_set"),
        ),
        "contamination",
    )
    sets = (
        found.where(F.size("windows") > 0)
        .groupBy("_set")
        .agg(F.first("windows").alias("windows"))
        .select("_set", F.explode("windows").alias("window"))
        .join(windows.select("item_id", F.xxhash64("words").alias("window")).distinct(), "window")
        .groupBy("_set")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return found.drop("windows").join(sets, "_set", "left").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def decontaminate(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, with all their columns.

    Rows with a null ``doc_id`` are kept.
    """
    hit = contamination(documents, items).where("n_hit > 0").select("doc_id")
    return without_ids(documents, hit)
