"""Shards that all have the mixture of sources of the whole corpus.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; a row's fractional rank is its rank divided by the
size of its source.  Sorting all rows by fractional rank interleaves the
sources in proportion, so equal cuts of that order all have the mixture.

No rank needs all rows of a source, or all rows, in one task: rows are counted
per slice of the hash (or rank) range, slices get their offsets from running
sums over these counts, and only ranks within a slice come from sorting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 20_000


def _ranked(df: DataFrame, group: list[str], part: str, order: list[str], rank: str) -> DataFrame:
    """Add the rank from 0 of each row in its group, where ``part`` cuts the group's order into slices."""
    keys = [*group, part]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return df.withColumn("_within", within).join(offsets, keys).withColumn(rank, F.col("_before") + F.col("_within")).drop(
        "_before", "_within", part
    )


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, without gaps) to every row.

    Shard sizes differ by one row at most, and each shard has every source in
    proportion.  A null source counts as a source of its own.  Rows are told
    apart by ``key``; rows that repeat it are placed like any others.  An
    empty table gives an empty table.  Existing columns ``shard`` and ``slot``
    are replaced; other columns are kept.
    """
    total = rows.count()
    slices = max(1, -(-total // SLICE_ROWS))
    shuffled: Column = F.xxhash64(F.lit(seed), F.col(key))
    keyed = (
        rows.drop("shard", "slot")
        .withColumn("_source", F.concat(F.lit("="), F.col(source).cast("string")))
        .na.fill("null", ["_source"])
        .withColumn("_order", shuffled)
        .withColumn("_slice", F.pmod(F.shiftright("_order", 20), F.lit(slices)))
    )
    ranked = _ranked(keyed, ["_source"], "_slice", ["_order", key], "_rank")
    sizes = keyed.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    placed = ranked.join(sizes, "_source").withColumn("_place", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = placed.withColumn("_all", F.lit(0)).withColumn("_slice", F.floor(F.col("_place") * slices))
    ordered = _ranked(placed, ["_all"], "_slice", ["_place", "_order", key], "_global")
    small, larger = divmod(total, shards)
    edge = larger * (small + 1)
    place = F.col("_global")
    size = F.lit(max(1, small))
    in_larger = place < edge
    return ordered.select(
        *[c for c in rows.columns if c not in ("shard", "slot")],
        F.when(in_larger, F.floor(place / (small + 1))).otherwise(larger + F.floor((place - edge) / size)).cast("int").alias("shard"),
        F.when(in_larger, place % (small + 1)).otherwise((place - edge) % size).cast("long").alias("slot"),
    )


def write_shards(placed: DataFrame, path: str, partitions: int) -> None:
    """Write rows from :func:`interleave` as Parquet, one folder per shard, in slot order.

    A shard is written by as many tasks as its size needs, since tasks take
    ranges of slots.
    """
    placed.repartitionByRange(partitions, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
