"""Running results as append-only ledgers: what each batch adds, summed up on reading.

Each merge adds one run under a snapshot root: the entries of its own records,
and the *origins* of the records, such as the files they arrived in.  Nothing
written before is touched.  An origin is merged once, whoever delivers it, so a
batch that is replayed, or a stream that starts over with a new checkpoint,
changes nothing.

:meth:`Ledger.compact` is a job of its own that sums up all runs so far in one.
It can run next to merges: runs that are added meanwhile stay in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.session import run_id
from supplyshare.sources.storage import Snapshot, completed_runs

ENTRIES = "entries"
ORIGINS = "origins"
# The runs that a compacted one stands for.
COVERED = "covered"
COMPACTED = "compacted"

ORIGIN = "origin"


def live_runs(spark: SparkSession, root: str) -> list[Snapshot]:
    """The runs that together hold every entry: the last compacted one, and those it doesn't cover."""
    runs = completed_runs(spark, root)
    compacted = max((r for r in runs if r.endswith(COMPACTED)), default=None)
    covered = set()
    if compacted:
        covered = {r["run"] for r in Snapshot(spark, root, run=compacted).read(COVERED).collect()}
    return [Snapshot(spark, root, run=r) for r in sorted(runs - covered)]


def _read(runs: list[Snapshot], table: str) -> DataFrame:
    return runs[0].spark.read.parquet(*[run.path(table) for run in runs])


@dataclass(frozen=True)
class Ledger:
    """``entries`` makes a batch's entries from its records; ``combine`` sums up entries and keeps their columns."""

    entries: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    cluster_by: str | None = None

    def merge(self, batch: DataFrame, root: str, origin: str | None = None) -> bool:
        """Add a batch of records to the ledger under ``root``; False if all of it was there already.

        Records come with a column ``origin`` that tells where they arrived;
        ``origin`` names that of the whole batch if they don't.  Records of
        origins that are in the ledger are left out, so an origin must be merged
        as a whole.
        """
        if origin is not None:
            batch = batch.withColumn(ORIGIN, F.lit(origin))
        origins = batch.select(ORIGIN).distinct()
        runs = live_runs(batch.sparkSession, root)
        if runs:
            origins = origins.join(_read(runs, ORIGINS), ORIGIN, "left_anti")
        snap = Snapshot(batch.sparkSession, root)
        if not snap.write(origins, ORIGINS):
            return False
        snap.write(self.entries(batch.join(snap.read(ORIGINS), ORIGIN, "left_semi").drop(ORIGIN)), ENTRIES)
        snap.commit()
        return True

    def read(self, spark: SparkSession, root: str) -> DataFrame | None:
        """The sum of all entries under ``root`` (None before the first merge)."""
        runs = live_runs(spark, root)
        return self.combine(_read(runs, ENTRIES)) if runs else None

    def compact(self, spark: SparkSession, root: str) -> None:
        """Sum up all runs of the ledger in one; no result changes."""
        runs = live_runs(spark, root)
        if len(runs) < 2:
            return
        snap = Snapshot(spark, root, run=f"{run_id()}.{COMPACTED}")
        snap.write(self.combine(_read(runs, ENTRIES)), ENTRIES, cluster_by=self.cluster_by)
        snap.write(_read(runs, ORIGINS), ORIGINS)
        covered = spark.createDataFrame([(run.run,) for run in runs], "run string")
        for run in runs:
            if run.run.endswith(COMPACTED):
                covered = covered.union(run.read(COVERED))
        snap.write(covered.coalesce(1), COVERED)
        snap.commit()
