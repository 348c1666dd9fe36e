"""Analysis queries over the registry and contract tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.  The
functions only wire stages to operators, so each is one Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.functions.dates import TRAILING_DAYS
from supplyshare.operators import contracts as contract_ops
from supplyshare.operators import diagnostics, kpis, registry as registry_ops
from supplyshare.operators.contracts import ELIGIBLE_COLUMNS
from supplyshare.operators.matching import MATCHED_COLUMNS
from supplyshare.plans.stages import MATCH_INPUTS, REGISTRY_INPUTS, Stages

# As-of date of the trailing window when none is given: the last publication
# day the contract tables cover.
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def buyer_keys() -> dict:
    """Contract-side keys of buyer rankings: the buyer id and name as written."""
    return {"buyer_id": F.col("buyer_id"), "buyer_name": F.col("buyer_name")}


def _stages(spark: SparkSession, base_dir: str, *needs: str) -> Stages:
    return Stages(spark, base_dir).require(*needs)


# Registry -----------------------------------------------------------------


def build_active_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active opted-in micro-entrepreneur establishments with composed 14-digit tax ids."""
    return _stages(spark, base_dir, *REGISTRY_INPUTS).registry


def compose_registry_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every establishment's parts and its zero-padded 14-digit tax id."""
    s = _stages(spark, base_dir, "establishments")
    return registry_ops.establishment_tax_ids(s.inputs.establishments)


def registry_top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _stages(spark, base_dir, *REGISTRY_INPUTS).registry_counts(("state",))
    return registry_ops.registry_top_states(counts)


def registry_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_ops.registry_preview(_stages(spark, base_dir, *REGISTRY_INPUTS).registry)


def registry_duplicate_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _stages(spark, base_dir, *REGISTRY_INPUTS).registry_counts(("branch_no", "check_digits"))
    return registry_ops.duplicate_tax_ids(counts)


def registry_status_values(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _stages(spark, base_dir, *REGISTRY_INPUTS).inputs
    return registry_ops.status_values(i.tax_regime, i.companies, i.establishments)


def orphan_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _stages(spark, base_dir, "companies", "establishments").inputs
    return registry_ops.orphan_establishments(i.companies, i.establishments)


def tax_regime_flag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_ops.flag_conflicts(_stages(spark, base_dir, "tax_regime").inputs.tax_regime)


def registry_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *REGISTRY_INPUTS, "activities")
    return diagnostics.registry_by_activity(s.registry_counts(("activity_code",)), s.inputs.activities)


def registry_penetration_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return diagnostics.registry_penetration(s.registry_counts(("branch_no", "check_digits", "state")), s.eligible)


# Contracts ----------------------------------------------------------------


def contract_supplier_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract's normalised supplier id (14 company digits or null)."""
    c = contract_ops.with_supplier_tax_id(_stages(spark, base_dir, "contracts").inputs.contracts)
    return c.select("numeroControlePNCP", "sequencialContrato", "dataAtualizacao", "supplier_tax_id")


def stage_eligible_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stages(spark, base_dir, "contracts").eligible.select(*ELIGIBLE_COLUMNS)


def contracts_trailing_window(
    spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    c = _stages(spark, base_dir, "contracts").inputs.contracts
    return contract_ops.trailing_window(c, as_of, days)


def supplier_id_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_ops.supplier_id_reasons(_stages(spark, base_dir, "contracts").inputs.contracts)


def supplier_id_check_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.check_digits(_stages(spark, base_dir, "contracts").eligible)


def upsert_contract_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_ops.latest_versions(_stages(spark, base_dir, "contracts").inputs.contracts)


def contracts_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_ops.exact_duplicates(_stages(spark, base_dir, "contracts").inputs.contracts)


def buyer_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_ops.buyer_name_variants(_stages(spark, base_dir, "contracts").inputs.contracts)


def publication_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_ops.publication_formats(_stages(spark, base_dir, "contracts").inputs.contracts)


def approx_distinct_suppliers_by_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.approx_distinct_suppliers(_stages(spark, base_dir, "contracts").eligible)


# Matching -----------------------------------------------------------------


def match_contracts_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stages(spark, base_dir, *MATCH_INPUTS).matched.select(*MATCHED_COLUMNS)


def eligible_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, "contracts", *REGISTRY_INPUTS)
    return diagnostics.eligible_by_supplier(s.eligible, s.registry_counts(("branch_no", "check_digits")))


def match_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    counts = s.registry_counts(("branch_no", "check_digits", "activity_code"))
    return diagnostics.match_multiplicity(s.eligible, counts, s.inputs.activities)


def lookup_fallback_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    counts = s.registry_counts(("branch_no", "check_digits", "activity_code"))
    return diagnostics.lookup_fallback_codes(s.eligible, counts, s.inputs.activities)


# KPIs ---------------------------------------------------------------------


def kpi_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: how much of the eligible contracts, by count and value, went to the registry."""
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.participation(s.eligible, s.weights)


def kpi_participation_windowed(
    spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = TRAILING_DAYS
) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.participation_windowed(s.eligible, s.weights, as_of, days)


def kpi_participation_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.participation_by_month(s.eligible, s.weights)


def kpi_participation_by_supplier_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How participation develops in each supplier state, month by month."""
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.participation_by_state_month(s.eligible, s.weights, s.inputs.establishments)


def participation_by_buyer_state(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.grouped_participation(s.eligible, s.weights, {"buyer_state": F.col("buyer_state")})


def participation_by_sphere(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.grouped_participation(s.eligible, s.weights, {"sphere": F.col("sphere")})


def participation_by_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.grouped_participation(s.eligible, s.weights, {"buyer_id": F.col("buyer_id")})


def cumulative_daily_share(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    return kpis.cumulative_daily_share(s.eligible, s.weights)


def kpi_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.by_state(_stages(spark, base_dir, *MATCH_INPUTS).totals(supplier=("state",)))


def kpi_top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_activities(_stages(spark, base_dir, *MATCH_INPUTS).totals(supplier=()))


def kpi_top_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_buyers(_stages(spark, base_dir, *MATCH_INPUTS).totals(buyer_keys(), supplier=()))


def kpi_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_series(_stages(spark, base_dir, *MATCH_INPUTS).totals(kpis.day_text_key(), supplier=()))


def kpi_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.by_supplier(_stages(spark, base_dir, *MATCH_INPUTS).totals(supplier=("legal_name",)))


def kpi_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.by_municipality(_stages(spark, base_dir, *MATCH_INPUTS).totals(supplier=("state", "municipality")))


def top_suppliers_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_suppliers_per_state(_stages(spark, base_dir, *MATCH_INPUTS).totals(supplier=("state",)))


def local_supply_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.local_supply_share(_stages(spark, base_dir, *MATCH_INPUTS).totals({"buyer_state": F.col("buyer_state")}, supplier=("state",)))


def buyer_top_supplier_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.buyer_top_supplier(_stages(spark, base_dir, *MATCH_INPUTS).totals({"buyer_id": F.col("buyer_id")}, supplier=()))


def participation_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """How eligible contracts and value split across supplier company size classes."""
    s = _stages(spark, base_dir, "contracts", "companies")
    return diagnostics.participation_by_size(s.eligible, s.inputs.companies)


def supplier_buyer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers each micro-entrepreneur supplier sells to, and over which days."""
    return kpis.supplier_buyer_reach(
        _stages(spark, base_dir, *MATCH_INPUTS).totals({"buyer_id": F.col("buyer_id"), **kpis.day_text_key()}, supplier=())
    )


def buyer_supplier_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How concentrated each buyer's micro-entrepreneur spending is across suppliers."""
    return kpis.buyer_supplier_concentration(
        _stages(spark, base_dir, *MATCH_INPUTS).totals({"buyer_id": F.col("buyer_id")}, supplier=())
    )


def new_suppliers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir, "contracts", *REGISTRY_INPUTS)
    return diagnostics.new_suppliers_by_month(s.eligible, s.registry_counts(("branch_no", "check_digits")))


def approx_value_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.approx_value_quantiles(_stages(spark, base_dir, *MATCH_INPUTS).matched)


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every input table and of the registry, eligible and matched stages.

    One job: the eight counts are branches of one union, and the matched count
    is the weighted eligible count, which equals the matched row count without
    building matched rows.
    """
    s = _stages(spark, base_dir, *MATCH_INPUTS)
    i = s.inputs
    parts = [diagnostics.stage_count(i.table(name), name) for name in
             ("companies", "establishments", "tax_regime", "activities", "contracts")]
    registry_rows = s.registry_counts(("branch_no",)).agg(F.sum("rows").cast("bigint").alias("rows"))
    parts.append(registry_rows.select(F.lit("registry").alias("stage"), F.coalesce("rows", F.lit(0)).alias("rows")))
    parts.append(diagnostics.stage_count(s.eligible, "eligible"))
    matched = kpis.participation(s.eligible, s.weights).select(
        F.lit("matched").alias("stage"), F.col("segment_contracts").alias("rows")
    )
    parts.append(matched)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
