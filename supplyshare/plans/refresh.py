"""Refresh: rebuild every table from the inputs and publish them as one snapshot.

:func:`run_refresh` starts from input tables, :func:`run_refresh_from_raw` from the
raw registry extract lines and the logged responses of the contract feed.
:func:`run_update` carries an earlier snapshot over to another window and
registry release.

The run writes the registry, eligible and matched tables and the five KPI
tables into a new run folder, reading each stored stage back for the next one
(so every stage is computed once and lineage stays short), then writes a
manifest of row counts and marks the run complete.  Any failure raises before
the mark, so readers keep seeing the previous complete snapshot.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.functions.dates import publication_day
from supplyshare.operators import kpis
from supplyshare.operators.contracts import ELIGIBLE_COLUMNS, eligible_rows, in_window
from supplyshare.operators.matching import MATCHED_COLUMNS, as_totals, match_rows, match_weights
from supplyshare.operators.registry import registry_preview, registry_top_states
from supplyshare.operators.releases import row_changes
from supplyshare.plans.stages import LATER, LATER_REGISTRY_INPUTS, MATCH_INPUTS, Stages
from supplyshare.session import configure, work_dir
from supplyshare.sources import extracts, feed
from supplyshare.sources.storage import Snapshot, stored
from supplyshare.tables import CONTRACT_SCHEMA, Inputs

TABLES = (
    "registry",
    "eligible",
    "matched",
    "kpi_participation",
    "kpi_by_state",
    "kpi_top_activities",
    "kpi_top_buyers",
    "kpi_daily_series",
)

# Tables that a run from raw inputs loads first.
LOADED_TABLES = ("companies", "establishments", "tax_regime", "activities", "contracts")

MANIFEST = "manifest"

# The months between which the registered update runs.
LAST_MONTH, THIS_MONTH = dt.date(2026, 5, 31), dt.date(2026, 6, 30)


def run_refresh(
    spark: SparkSession,
    inputs_dir: str,
    output_root: str,
    contracts: DataFrame | None = None,
) -> Snapshot:
    """Rebuild all tables from ``inputs_dir`` into a new snapshot under ``output_root``.

    ``contracts`` replaces the stored contract table when given (for example
    the output of a fresh feed collection).  Returns the committed snapshot.
    """
    stages = Stages(spark, inputs_dir, tables={"contracts": contracts} if contracts is not None else None).require(*MATCH_INPUTS)
    snap = Snapshot(spark, output_root)
    counts = _write_analysis(snap, stages)
    manifest = spark.createDataFrame([(t, counts[t]) for t in TABLES], "table_name string, row_count bigint")
    snap.write(manifest.coalesce(1), MANIFEST)
    snap.commit()
    return snap


def run_refresh_from_raw(spark: SparkSession, raw_dir: str, output_root: str) -> Snapshot:
    """Load the raw extract files and feed responses, and rebuild all tables from them in one snapshot.

    ``raw_dir`` holds ``extract_lines`` and ``feed_pages``.  The snapshot has the
    loaded tables next to the analysis, and malformed records in tables of their
    own (``rejected_companies``, ...).  Its manifest has the number of rows and of
    rejected records of each table.  Without any companies, establishments or
    tax-regime file the run fails; the activity lookup is optional.
    """
    raw = Inputs(configure(spark), raw_dir).require("extract_lines", "feed_pages")
    snap = Snapshot(spark, output_root)

    def load(kind: str) -> tuple[int, int]:
        table, rejected = extracts.load_extract(raw.extract_lines, kind, require=kind != "activities")
        columns = extracts.LAYOUTS[kind][0]
        return snap.write(table.select(*columns), kind), snap.write(rejected, f"rejected_{kind}")

    def land() -> tuple[int, int]:
        records = feed.landed_records(raw.feed_pages).select(*feed.KEY, *CONTRACT_SCHEMA.names)
        return snap.write(records, "contracts"), 0

    with ThreadPoolExecutor(max_workers=len(LOADED_TABLES)) as pool:
        jobs = {name: pool.submit(land) if name == "contracts" else pool.submit(load, name) for name in LOADED_TABLES}
        loaded = {name: job.result() for name, job in jobs.items()}

    stages = Stages(spark, snap.folder, tables={name: snap.read(name) for name in LOADED_TABLES})
    counts = loaded | {name: (n, 0) for name, n in _write_analysis(snap, stages).items()}
    rows = [(name, *counts[name]) for name in (*LOADED_TABLES, *TABLES)]
    manifest = spark.createDataFrame(rows, "table_name string, row_count bigint, rejected bigint")
    snap.write(manifest.coalesce(1), MANIFEST)
    snap.commit()
    return snap


def run_update(earlier: Snapshot, stages: Stages, output_root: str, earlier_as_of: dt.date, as_of: dt.date) -> Snapshot:
    """Carry a snapshot of the trailing window up to ``earlier_as_of`` over to ``as_of`` and the registry of ``stages``.

    The result equals a full rebuild, but contracts are read only for days that
    enter the window, and matched again only for those days and for suppliers
    whose registry rows changed; everything else comes from the earlier tables.
    A registry release is a full extract, and building it takes less than
    comparing it with the last one would.  Contracts already published and the
    activity lookup must be those of the earlier snapshot.

    The manifest has the number of rows of each table before and after, and how
    many were removed and added; a changed row counts as both.
    """
    spark, activities = stages.spark, stages.inputs.activities
    snap = Snapshot(spark, output_root)
    day = publication_day("dataPublicacaoPncp")
    stays, was_there = in_window(day, as_of), in_window(day, earlier_as_of)

    after = {"registry": snap.write(stages.registry, "registry", cluster_by="tax_id")}
    changes = {"registry": stored(row_changes(earlier.read("registry"), snap.read("registry")), "registry-changes")}
    changed = changes["registry"].where("tax_id is not null").select(F.col("tax_id").alias("supplier_tax_id"), F.lit(True).alias("changed")).distinct()

    before = earlier.read("eligible")
    entering = stored(eligible_rows(stages.inputs.contracts.where(stays & ~was_there)).select(*ELIGIBLE_COLUMNS), "entering-contracts")
    after["eligible"] = snap.write(before.where(stays).unionAll(entering), "eligible")
    changes["eligible"] = row_changes(before.where(~stays), entering)

    before = earlier.read("matched").join(changed, "supplier_tax_id", "left")
    keep = stays & F.col("changed").isNull()
    touched = snap.read("eligible").join(changed, "supplier_tax_id", "left").where(~was_there | F.col("changed").isNotNull())
    rematched = stored(match_rows(touched, snap.read("registry"), activities).select(*MATCHED_COLUMNS), "rematched-contracts")
    after["matched"] = snap.write(before.where(keep).select(*MATCHED_COLUMNS).unionAll(rematched), "matched")
    changes["matched"] = row_changes(before.where(~keep), rematched)

    after |= _write_kpis(snap, activities)
    changes |= {name: row_changes(earlier.read(name), snap.read(name)) for name in TABLES if name not in changes}

    removed, added = (F.coalesce(F.sum(F.greatest(sign * F.col("more"), F.lit(0))), F.lit(0)) for sign in (F.lit(-1), F.lit(1)))
    moved = {name: tuple(rows.agg(removed, added).first()) for name, rows in changes.items()}
    known = {r["table_name"]: r["row_count"] for r in earlier.read(MANIFEST).collect()}
    manifest = spark.createDataFrame(
        [(t, known[t], after[t], *moved[t]) for t in TABLES], "table_name string, rows_before bigint, row_count bigint, rows_removed bigint, rows_added bigint"
    )
    snap.write(manifest.coalesce(1), MANIFEST)
    snap.commit()
    return snap


def _write_analysis(snap: Snapshot, stages: Stages) -> dict[str, int]:
    """Write the registry, contract and KPI tables of a snapshot; returns their row counts."""
    inputs = stages.inputs

    # Registry and eligible contracts do not depend on each other: write both at once.
    counts = _write_all(
        snap,
        {
            "registry": (stages.registry, {"cluster_by": "tax_id"}),
            "eligible": (eligible_rows(inputs.contracts).select(*ELIGIBLE_COLUMNS), {}),
        },
    )
    registry, eligible = snap.read("registry"), snap.read("eligible")

    matched = match_rows(eligible, registry, inputs.activities).select(*MATCHED_COLUMNS)
    counts["matched"] = snap.write(matched, "matched")
    return counts | _write_kpis(snap, inputs.activities)


def _write_kpis(snap: Snapshot, activities: DataFrame) -> dict[str, int]:
    """Write the KPI tables from the stages stored in the snapshot; returns their row counts."""
    eligible, matched = snap.read("eligible"), as_totals(snap.read("matched"))
    # The KPI tables read the stored stages and are independent small jobs: run them concurrently.
    weights = match_weights(snap.read("registry"), activities)
    return _write_all(
        snap,
        {
            "kpi_participation": (kpis.participation(eligible, weights), {}),
            "kpi_by_state": (kpis.by_state(matched), {}),
            "kpi_top_activities": (kpis.top_activities(matched), {}),
            "kpi_top_buyers": (kpis.top_buyers(matched), {}),
            "kpi_daily_series": (kpis.daily_series(matched), {}),
        },
    )


def _write_all(snap: Snapshot, tables: dict[str, tuple[DataFrame, dict]]) -> dict[str, int]:
    """Write several tables as concurrent Spark jobs; any failure is raised after all have stopped."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(snap.write, df, name, **opts) for name, (df, opts) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def refresh_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a full refresh into the session's work area and return its manifest of row counts."""
    snap = run_refresh(spark, base_dir, f"{work_dir(spark)}/refresh_snapshot")
    return snap.read(MANIFEST)


def refresh_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run everything from the raw extract files and feed responses; returns rows and rejected records of every table."""
    snap = run_refresh_from_raw(spark, base_dir, f"{work_dir(spark)}/refresh_from_raw")
    return snap.read(MANIFEST)


def refresh_incremental(spark: SparkSession, base_dir: str, last_month: dt.date = LAST_MONTH, this_month: dt.date = THIS_MONTH) -> DataFrame:
    """Carry last month's snapshot over to this month and the next registry release; returns how each table changed."""
    root = f"{work_dir(spark)}/refresh_incremental"
    stages = Stages(spark, base_dir, LATER).require("contracts", "activities", *LATER_REGISTRY_INPUTS)
    published = stages.inputs.contracts.where(in_window(publication_day("dataPublicacaoPncp"), last_month))
    snap = run_update(run_refresh(spark, base_dir, root, published), stages, root, last_month, this_month)
    return snap.read(MANIFEST).withColumnRenamed("row_count", "rows_after")


def registry_report(snap: Snapshot, k: int = 10, sample: int = 5) -> dict:
    """Row count, top states and a small ordered sample of a snapshot's registry, for inspection."""
    registry = snap.read("registry")
    manifest = {r.table_name: r.row_count for r in snap.read(MANIFEST).collect()}
    return {
        "rows": manifest["registry"],
        "top_states": [tuple(r) for r in registry_top_states(registry, k).collect()],
        "sample": [r.asDict() for r in registry_preview(registry, sample).collect()],
    }
