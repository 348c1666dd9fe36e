"""Which keys occur in a table, as a bitmap of fixed size that can be sent to every task.

A bitmap may report a key that isn't there, never miss one that is.  It only
spares later steps from most of the rows they would drop anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyshare.sources.storage import stored

BITS = 26


def key_bitmap(df: DataFrame, key: str) -> np.ndarray:
    """Bitmap of the low ``BITS`` bits of the 64-bit keys in column ``key``: 8 MB, whatever the table's size."""
    low = F.col(key).bitwiseAND(F.lit(2**BITS - 1))
    bits = (
        df.select(F.shiftright(low, 5).alias("cell"), F.expr(f"shiftleft(1L, int(`{key}` & 31))").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(2 ** (BITS - 5), np.uint32)
    cells[bits["cell"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint32)
    return cells


def may_occur(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each signed 64-bit key may be in the table behind the bitmap."""
    low = keys & (2**BITS - 1)
    return (cells[low >> 5] >> (low & 31).astype(np.uint32)) & 1 == 1


def without_ids(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``gone``, with all their columns; those with a null id stay.

    Only documents that may be in ``gone`` are joined with it, so the texts of the others aren't shuffled.
    """
    gone = stored(gone.select("doc_id"), "left-out")
    cells = key_bitmap(gone.select(F.xxhash64("doc_id").alias("key")), "key")

    def part(likely: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, keys = batch.columns
                rows = pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])
                yield rows.filter(pa.array(may_occur(cells, keys.to_numpy()) == likely))

        return documents.select("*", F.xxhash64("doc_id").alias("_key")).mapInArrow(run, documents.schema)

    return part(False).unionAll(part(True).join(gone, "doc_id", "left_anti").select(documents.columns))
