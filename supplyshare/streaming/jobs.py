"""Structured Streaming jobs over arriving contract records and feed responses.

Every job reads files as they land (``readStream``) and keeps its progress in a
checkpoint folder.

* :func:`start_daily_series`, :func:`start_participation` and :func:`start_upsert` add
  what each batch contributes to a ledger (see :mod:`~supplyshare.streaming.ledger`), from
  which the current result is read.  A file counts once, whatever happens to the
  stream or its checkpoint, and no state is kept between batches.  The first two
  reduce a batch to one row per supplier (and day) before they join the match
  weights, so a supplier with a third of all records is no heavier than others.
  A late record simply adds to its own day.
* :func:`start_feed_collection` parses feed responses as they arrive and lands
  each record once, de-duplicating on (collector, day, offset) in state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyshare.functions.dates import publication_day
from supplyshare.functions.keys import supplier_tax_id
from supplyshare.operators import kpis
from supplyshare.operators.contracts import eligible_rows
from supplyshare.operators.kpis import TOTAL
from supplyshare.sources import feed
from supplyshare.streaming import versions
from supplyshare.streaming.ledger import ORIGIN, Ledger
from supplyshare.tables import CONTRACT_SCHEMA, FEED_PAGE_SCHEMA


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as an exact glob."""
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source(path))


def daily_series(weights: DataFrame | None = None) -> Ledger:
    """Ledger of matched contracts and value per publication day; ``weights`` are only needed to merge."""

    def entries(contracts: DataFrame) -> DataFrame:
        per_day = kpis.weighted_totals(eligible_rows(contracts), weights, {"day": publication_day("dataPublicacaoPncp")})
        matched = per_day.where("weight is not null").select("day", (F.col("_n") * F.col("weight")).alias("n_contracts"), (F.col("_v") * F.col("weight")).alias("total_value"))
        return combine(matched)

    def combine(days: DataFrame) -> DataFrame:
        return days.groupBy("day").agg(F.sum("n_contracts").alias("n_contracts"), F.sum("total_value").cast(TOTAL).alias("total_value"))

    return Ledger(entries, combine)


def participation(weights: DataFrame | None = None) -> Ledger:
    """Ledger of the contracts and values behind the participation shares; ``weights`` are only needed to merge."""
    columns = ("segment_contracts", "total_contracts", "segment_value", "total_value")

    def entries(contracts: DataFrame) -> DataFrame:
        return kpis.weighted_totals(eligible_rows(contracts), weights).agg(*kpis.participation_measures())

    def combine(totals: DataFrame) -> DataFrame:
        return totals.agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in columns])

    return Ledger(entries, combine)


def current_participation(spark: SparkSession, root: str) -> DataFrame | None:
    """The participation row from the ledger of :func:`start_participation` (None before the first batch)."""
    totals = participation().read(spark, root)
    return kpis.with_shares(totals) if totals is not None else None


def _start(
    spark: SparkSession, contracts_path: str, ledger: Ledger, output_root: str, checkpoint: str, available_now: bool, max_files_per_trigger: int | None
) -> StreamingQuery:
    """Merge arriving contract files into a ledger."""
    contracts = read_stream(spark, contracts_path, CONTRACT_SCHEMA, max_files_per_trigger)
    writer = (
        contracts.select("*", F.col("_metadata.file_path").alias(ORIGIN))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: ledger.merge(batch, output_root) and None)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_series(
    spark: SparkSession,
    contracts_path: str,
    weights: DataFrame,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the daily matched series current as contract files arrive; read it with ``daily_series().read``."""
    return _start(spark, contracts_path, daily_series(weights), output_root, checkpoint, available_now, max_files_per_trigger)


def start_participation(
    spark: SparkSession,
    contracts_path: str,
    weights: DataFrame,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the overall participation row current as contract files arrive; read it with :func:`current_participation`."""
    return _start(spark, contracts_path, participation(weights), output_root, checkpoint, available_now, max_files_per_trigger)


def start_upsert(
    spark: SparkSession,
    contracts_path: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the current contracts up to date, the latest revision winning; read them with ``versions.current_table``."""
    return _start(spark, contracts_path, versions.REVISIONS, output_root, checkpoint, available_now, max_files_per_trigger)


def start_feed_collection(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land each feed record once as responses arrive, appending to a Parquet table.

    The stream keeps the (collector, day, offset) keys it has landed in state;
    the file sink's commit log makes the appends exactly-once across restarts.
    """
    pages = read_stream(spark, pages_path, FEED_PAGE_SCHEMA, max_files_per_trigger)
    records = feed.response_records(pages).dropDuplicates(list(feed.KEY))
    landed = feed.collected_view(
        records.select(
            *feed.KEY,
            "record.*",
        ).withColumn("supplier_tax_id", supplier_tax_id("tipoPessoa", "niFornecedor"))
    )
    writer = (
        landed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
