"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], list]:
    """Texts and labels of at most ``rows`` labelled documents, picked by a hash of their id.

    Only ids and labels are ranked; the join then reads the texts of the picked
    ids.  Rows with a null id, label or text are left out.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return _texts(documents, picked)


def texts_per_label(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[bytes], list, float]:
    """Like ``labelled_texts`` for labels 1 and 0, but the rarer one gets up to half of the rows.

    Also returns what to add to the log-odds of label 1 in the sample to get
    those among all labelled rows: 0 if the sample holds them all.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    ones, total = usable.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    counts = [int(total - ones), int(ones)]
    rare = int(counts[1] <= counts[0])
    taken = [min(count, rows // 2) for count in counts]
    taken[1 - rare] = min(counts[1 - rare], rows - taken[rare])
    zeros, others = (usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken[k]) for k in (0, 1))
    shift = log(counts[1] / taken[1]) - log(counts[0] / taken[0]) if min(taken) else 0.0
    return *_texts(documents, zeros.unionAll(others)), shift


def _texts(documents: DataFrame, picked: DataFrame) -> tuple[list[bytes], list]:
    found = (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("text"), "label")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return found["text"].to_pylist(), found["label"].to_pylist()
