"""Table sinks and snapshots on shared storage.

A *snapshot root* holds one folder per run (``runs/<run id>/<table>``) and a
completion log (``_complete``, a text dataset with one run id per line).  A run
writes all of its tables first and appends its id to the log last; readers
take the greatest completed id.  Appending to the log only adds a new file, so
readers see either the previous complete run or the new one, never a
half-written set of tables, and a failed run leaves the previous one readable.

Nothing is ever deleted or overwritten: every run, and every attempt of a
run, writes into a folder of its own, and "replacing" a table means
publishing a newer run.  Old runs can be removed by a retention job.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.session import run_id, scratch_path

COMPLETE_LOG = "_complete"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    cluster_by: str | None = None,
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> int:
    """Write ``df`` as a new dataset at ``path`` and return the number of rows written.

    By default the path must not exist yet, so a write never removes data.

    The count is taken from the written files, whose footers hold it.  Counting
    during the write could count rows twice when a lost executor's tasks run again.
    With ``cluster_by``, rows are rebalanced on that key and sorted within each
    file, so files hold narrow key ranges and scans that filter on the key skip
    files.  A rebalance (unlike a plain repartition) lets adaptive execution
    split a partition that one very frequent key would overload.
    """
    if cluster_by is not None:
        hint = ("rebalance", partitions, cluster_by) if partitions else ("rebalance", cluster_by)
        df = df.hint(*hint).sortWithinPartitions(cluster_by)
    writer = df.write.mode(mode)
    if fmt == "json":
        writer.option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)
    else:
        writer.format(fmt).save(path)
    return stored_rows(df.sparkSession, path, fmt)


def stored_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """The number of rows in the dataset at ``path``; JSON has one per line."""
    return spark.read.format("text" if fmt == "json" else fmt).load(path).count()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the session's shared work area and read it back.

    Later steps then neither repeat the work behind ``df`` nor depend on the
    executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the dataset at ``path``, which need not exist yet."""
    df.write.mode("append").format(fmt).save(path)


def save_bucketed(
    df: DataFrame, table: str, path: str, key: str, buckets: int, mode: str = "errorifexists"
) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key`` at ``path``.

    Later joins of two tables bucketed the same way on ``key`` need no shuffle.
    """
    (
        df.write.mode(mode)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )


class Snapshot:
    """One run's folder under a snapshot root; see the module docstring.

    ``name`` orders runs (a batch id, a date); each attempt gets a random
    suffix, so a retried attempt never writes into an earlier attempt's folder.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None, run: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run or (f"{name}.{uuid.uuid4().hex[:8]}" if name is not None else run_id())

    @property
    def name(self) -> str:
        """The ordering part of the run id."""
        return self.run.rsplit(".", 1)[0]

    @property
    def folder(self) -> str:
        return f"{self.root}/runs/{self.run}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, **options) -> int:
        return write_table(df, self.path(table), **options)

    def read(self, table: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(table))

    def commit(self) -> None:
        """Mark the run complete; call only after every table is written."""
        marker = self.spark.createDataFrame([(self.run,)], "value string")
        marker.coalesce(1).write.mode("append").text(f"{self.root}/{COMPLETE_LOG}")


def _complete_log(spark: SparkSession, root: str) -> DataFrame | None:
    log = f"{root.rstrip('/')}/{COMPLETE_LOG}"
    if "://" not in log and not os.path.exists(log.removeprefix("file:")):
        return None
    try:
        return spark.read.text(log)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def completed_runs(spark: SparkSession, root: str) -> set[str]:
    """The ids of all complete runs under ``root``."""
    log = _complete_log(spark, root)
    return {r["value"] for r in log.collect()} if log is not None else set()


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """The most recent complete snapshot under ``root``, or None.

    The greatest run id is found with an aggregate, so only one row reaches
    the driver however many runs the log holds.
    """
    log = _complete_log(spark, root)
    latest = log.agg(F.max("value").alias("run")).first()["run"] if log is not None else None
    return Snapshot(spark, root, run=latest) if latest else None
