"""Streaming queries: run each stream over the stored tables until it has read everything.

Each call uses a new folder under the session's work area for its checkpoint
and output, drives the stream with an ``availableNow`` trigger (every file
present is read, in micro-batches, then the query stops) and returns the
published result.  A long-running deployment uses the same ``start_*``
functions with a processing-time trigger on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyshare.operators.matching import match_weights
from supplyshare.plans.stages import MATCH_INPUTS, Stages
from supplyshare.session import scratch_path
from supplyshare.sources.storage import write_table
from supplyshare.streaming import jobs, versions
from supplyshare.tables import Inputs, table_path


def _stored_weights(spark: SparkSession, stages: Stages, folder: str) -> DataFrame:
    """Match weights written once as a table, so each micro-batch joins stored data."""
    path = f"{folder}/weights"
    write_table(match_weights(stages.registry, stages.inputs.activities), path)
    return spark.read.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily matched series kept by a stream over the contract records."""
    stages = Stages(spark, base_dir).require(*MATCH_INPUTS)
    folder = scratch_path(spark, "stream_daily_series")
    weights = _stored_weights(spark, stages, folder)
    _run(jobs.start_daily_series(spark, table_path(base_dir, "contracts"), weights, f"{folder}/out",
                                 f"{folder}/checkpoint"))
    return jobs.daily_series().read(spark, f"{folder}/out").orderBy("day")


def stream_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The participation row kept by a stream over the contract records."""
    stages = Stages(spark, base_dir).require(*MATCH_INPUTS)
    folder = scratch_path(spark, "stream_participation")
    weights = _stored_weights(spark, stages, folder)
    _run(jobs.start_participation(spark, table_path(base_dir, "contracts"), weights, f"{folder}/out",
                                  f"{folder}/checkpoint"))
    return jobs.current_participation(spark, f"{folder}/out")


def stream_upsert_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current contracts, from the revisions that each micro-batch added."""
    Inputs(spark, base_dir).require("contracts")
    folder = scratch_path(spark, "stream_upsert_contracts")
    _run(jobs.start_upsert(spark, table_path(base_dir, "contracts"), f"{folder}/out", f"{folder}/checkpoint"))
    return versions.current_table(spark, f"{folder}/out")


def stream_collect_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records landed by a stream over the response log, each exactly once."""
    Inputs(spark, base_dir).require("feed_pages")
    folder = scratch_path(spark, "stream_collect_contracts")
    _run(jobs.start_feed_collection(spark, table_path(base_dir, "feed_pages"), f"{folder}/out",
                                    f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out")
