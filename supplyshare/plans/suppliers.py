"""Queries on how suppliers relate to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyshare.operators import suppliers
from supplyshare.plans.stages import REGISTRY_INPUTS, Stages


def related_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suppliers that share contact details, directly or through others, and their common buyers."""
    stages = Stages(spark, base_dir).require("contracts", "establishments")
    return suppliers.related_suppliers(stages.eligible, stages.inputs.establishments)


def direct_competitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten closest competitors of each micro-entrepreneur supplier, and what they earn per contract."""
    stages = Stages(spark, base_dir).require("contracts", *REGISTRY_INPUTS)
    return suppliers.direct_competitors(stages.eligible, stages.registry_counts(("branch_no", "check_digits", "activity_code")))
