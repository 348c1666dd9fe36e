"""Queries that check the segment's contracts and the published figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplyshare.operators import segment
from supplyshare.operators.registry import establishment_tax_ids
from supplyshare.plans.stages import MATCH_INPUTS, REGISTRY_INPUTS, Stages

FIRST_RUN, LAST_RUN = dt.date(2026, 1, 1), dt.date(2026, 7, 1)


def _stages(spark: SparkSession, base_dir: str) -> tuple[Stages, DataFrame]:
    """The inputs, and the tax ids of the active registry."""
    stages = Stages(spark, base_dir).require("contracts", *REGISTRY_INPUTS)
    return stages, stages.registry_counts(("branch_no", "check_digits"))


def segment_limit_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-entrepreneurs whose public contracts alone exceed the segment's yearly revenue limit."""
    stages, registry = _stages(spark, base_dir)
    return segment.limit_breaches(stages.inputs.contracts, registry)


def recover_supplier_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered firms behind contracts dropped for an unusable supplier id."""
    stages, registry = _stages(spark, base_dir)
    return segment.recovered_suppliers(stages.inputs.contracts, establishment_tax_ids(stages.inputs.establishments), registry)


def segment_contract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that mark purchases from micro-entrepreneurs."""
    stages, registry = _stages(spark, base_dir)
    return segment.contract_terms(stages.inputs.contracts, registry)


def contracts_moving_value_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contracts that move the published share of value most, to catch wrong values before publication."""
    stages = Stages(spark, base_dir).require(*MATCH_INPUTS)
    return segment.share_movers(stages.eligible, stages.weights)


def restate_published_months(spark: SparkSession, base_dir: str, first_run: dt.date = FIRST_RUN, last_run: dt.date = LAST_RUN) -> DataFrame:
    """What each monthly run would have published, beside the same months' figures today."""
    months = range(first_run.year * 12 + first_run.month - 1, last_run.year * 12 + last_run.month)
    stages, registry = _stages(spark, base_dir)
    return segment.restated_months(stages.inputs.contracts, registry, [dt.date(m // 12, m % 12 + 1, 1) for m in months])
