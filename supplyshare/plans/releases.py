"""Queries that compare registry releases, or the registry now with the registry of another day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyshare.operators import releases
from supplyshare.plans.stages import LATER, LATER_REGISTRY_INPUTS, MATCH_INPUTS, REGISTRY_INPUTS, Stages


def _releases(spark: SparkSession, base_dir: str, *names: str) -> tuple[Stages, Stages]:
    earlier = Stages(spark, base_dir).require(*REGISTRY_INPUTS, *LATER_REGISTRY_INPUTS, *names)
    return earlier, Stages(spark, base_dir, LATER)


def registry_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows that the next release adds or removes."""
    columns = ("branch_no", "check_digits", "state", "municipality", "activity_code", "status")
    earlier, later = (s.registry_counts(columns, ("legal_name",)) for s in _releases(spark, base_dir))
    return releases.registry_changes(earlier, later)


def registry_release_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suppliers whose contracts enter or leave the matched set with the next release."""
    earlier, later = _releases(spark, base_dir, "contracts", "activities")
    return releases.release_impact(earlier.eligible, earlier.weights, later.weights)


def participation_at_publication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participation by the supplier's standing today and on the day of publication."""
    s = Stages(spark, base_dir).require(*MATCH_INPUTS)
    i = s.inputs
    return releases.participation_at_publication(
        s.eligible, releases.regime_periods(i.tax_regime, i.companies, i.establishments)
    )
