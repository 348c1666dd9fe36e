"""Each analysis query against its reference SQL, run by DuckDB over the same tables.

The odd tables hold nulls, repeated rows and repeated keys; sf0.01 is a larger
clean-ish sample.  Ordered outputs are also checked for order.
"""

import pytest

import oracle
from supplyshare.plans import analytics, refresh, releases, reports, segment, suppliers
from supplyshare.plans import reference_sql as sql

QUERIES = {
    "build_active_registry": (analytics.build_active_registry, sql.BUILD_ACTIVE_REGISTRY, False),
    "compose_registry_tax_ids": (analytics.compose_registry_tax_ids, sql.COMPOSE_REGISTRY_TAX_IDS, False),
    "registry_top_states": (analytics.registry_top_states, sql.REGISTRY_TOP_STATES, True),
    "registry_preview": (analytics.registry_preview, sql.REGISTRY_PREVIEW, True),
    "registry_duplicate_tax_ids": (analytics.registry_duplicate_tax_ids, sql.REGISTRY_DUPLICATE_TAX_IDS, False),
    "registry_status_values": (analytics.registry_status_values, sql.REGISTRY_STATUS_VALUES, False),
    "orphan_establishments": (analytics.orphan_establishments, sql.ORPHAN_ESTABLISHMENTS, False),
    "tax_regime_flag_conflicts": (analytics.tax_regime_flag_conflicts, sql.TAX_REGIME_FLAG_CONFLICTS, False),
    "registry_by_activity": (analytics.registry_by_activity, sql.REGISTRY_BY_ACTIVITY, False),
    "registry_penetration_by_state": (
        analytics.registry_penetration_by_state, sql.REGISTRY_PENETRATION_BY_STATE, False),
    "contract_supplier_ids": (analytics.contract_supplier_ids, sql.CONTRACT_SUPPLIER_IDS, False),
    "stage_eligible_contracts": (analytics.stage_eligible_contracts, sql.STAGE_ELIGIBLE_CONTRACTS, False),
    "contracts_trailing_window": (analytics.contracts_trailing_window, sql.CONTRACTS_TRAILING_WINDOW, False),
    "supplier_id_rejections": (analytics.supplier_id_rejections, sql.SUPPLIER_ID_REJECTIONS, False),
    "supplier_id_check_digits": (analytics.supplier_id_check_digits, sql.SUPPLIER_ID_CHECK_DIGITS, False),
    "upsert_contract_versions": (analytics.upsert_contract_versions, sql.UPSERT_CONTRACT_VERSIONS, False),
    "contracts_exact_duplicates": (analytics.contracts_exact_duplicates, sql.CONTRACTS_EXACT_DUPLICATES, False),
    "buyer_name_variants": (analytics.buyer_name_variants, sql.BUYER_NAME_VARIANTS, False),
    "publication_format_audit": (analytics.publication_format_audit, sql.PUBLICATION_FORMAT_AUDIT, False),
    "match_contracts_registry": (analytics.match_contracts_registry, sql.MATCH_CONTRACTS_REGISTRY, False),
    "eligible_by_supplier": (analytics.eligible_by_supplier, sql.ELIGIBLE_BY_SUPPLIER, False),
    "match_multiplicity": (analytics.match_multiplicity, sql.MATCH_MULTIPLICITY, False),
    "lookup_fallback_codes": (analytics.lookup_fallback_codes, sql.LOOKUP_FALLBACK_CODES, False),
    "kpi_participation": (analytics.kpi_participation, sql.KPI_PARTICIPATION, False),
    "kpi_participation_windowed": (analytics.kpi_participation_windowed, sql.KPI_PARTICIPATION_WINDOWED, False),
    "kpi_participation_by_month": (analytics.kpi_participation_by_month, sql.KPI_PARTICIPATION_BY_MONTH, False),
    "kpi_participation_by_supplier_state_month": (
        analytics.kpi_participation_by_supplier_state_month, sql.PARTICIPATION_BY_SUPPLIER_STATE_MONTH, False),
    "participation_at_publication": (
        releases.participation_at_publication, sql.PARTICIPATION_AT_PUBLICATION, False),
    "registry_snapshot_diff": (releases.registry_snapshot_diff, sql.REGISTRY_SNAPSHOT_DIFF, False),
    "registry_release_impact": (releases.registry_release_impact, sql.REGISTRY_RELEASE_IMPACT, False),
    "segment_limit_breaches": (segment.segment_limit_breaches, sql.SEGMENT_LIMIT_BREACHES, False),
    "recover_supplier_ids": (segment.recover_supplier_ids, sql.RECOVER_SUPPLIER_IDS, False),
    "segment_contract_terms": (segment.segment_contract_terms, sql.SEGMENT_CONTRACT_TERMS, False),
    "contracts_moving_value_share": (segment.contracts_moving_value_share, sql.CONTRACTS_MOVING_VALUE_SHARE, True),
    "restate_published_months": (segment.restate_published_months, sql.RESTATE_PUBLISHED_MONTHS, False),
    "related_suppliers": (suppliers.related_suppliers, sql.RELATED_SUPPLIERS, False),
    "direct_competitors": (suppliers.direct_competitors, sql.DIRECT_COMPETITORS, False),
    "participation_by_buyer_state": (
        analytics.participation_by_buyer_state, sql.PARTICIPATION_BY_BUYER_STATE, False),
    "participation_by_sphere": (analytics.participation_by_sphere, sql.PARTICIPATION_BY_SPHERE, False),
    "participation_by_buyer": (analytics.participation_by_buyer, sql.PARTICIPATION_BY_BUYER, False),
    "cumulative_daily_share": (analytics.cumulative_daily_share, sql.CUMULATIVE_DAILY_SHARE, False),
    "kpi_by_state": (analytics.kpi_by_state, sql.KPI_BY_STATE + "\nORDER BY total_value DESC, state NULLS LAST", True),
    "kpi_top_activities": (analytics.kpi_top_activities, sql.KPI_TOP_ACTIVITIES, True),
    "kpi_top_buyers": (analytics.kpi_top_buyers, sql.KPI_TOP_BUYERS, True),
    "kpi_daily_series": (analytics.kpi_daily_series, sql.KPI_DAILY_SERIES + "\nORDER BY day NULLS LAST", True),
    "kpi_by_supplier": (analytics.kpi_by_supplier, sql.KPI_BY_SUPPLIER, False),
    "kpi_by_municipality": (analytics.kpi_by_municipality, sql.KPI_BY_MUNICIPALITY, False),
    "top_suppliers_per_state": (analytics.top_suppliers_per_state, sql.TOP_SUPPLIERS_PER_STATE, False),
    "local_supply_share": (analytics.local_supply_share, sql.LOCAL_SUPPLY_SHARE, False),
    "buyer_top_supplier_share": (analytics.buyer_top_supplier_share, sql.BUYER_TOP_SUPPLIER_SHARE, False),
    "new_suppliers_by_month": (analytics.new_suppliers_by_month, sql.NEW_SUPPLIERS_BY_MONTH, False),
    "stage_counts": (analytics.stage_counts, sql.STAGE_COUNTS, False),
    "supplier_buyer_reach": (analytics.supplier_buyer_reach, sql.SUPPLIER_BUYER_REACH, False),
    "participation_by_size": (analytics.participation_by_size, sql.PARTICIPATION_BY_SIZE, False),
    "buyer_supplier_concentration": (
        analytics.buyer_supplier_concentration, sql.BUYER_SUPPLIER_CONCENTRATION, False),
    "report_share_slices": (reports.report_share_slices, sql.REPORT_SHARE_SLICES, False),
    "report_headline_cards": (reports.report_headline_cards, sql.REPORT_HEADLINE_CARDS, False),
    "report_top_states": (reports.report_top_states, sql.REPORT_TOP_STATES + "\nORDER BY position", True),
    "report_daily_series": (reports.report_daily_series, sql.REPORT_DAILY_SERIES + "\nORDER BY day NULLS LAST",
                            True),
    "report_top_activities": (reports.report_top_activities, sql.REPORT_TOP_ACTIVITIES + "\nORDER BY position",
                              True),
    "report_top_buyers": (reports.report_top_buyers, sql.REPORT_TOP_BUYERS + "\nORDER BY position", True),
    "report_top_suppliers": (reports.report_top_suppliers, sql.REPORT_TOP_SUPPLIERS + "\nORDER BY position",
                             True),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_against_reference_sql_odd(spark, odd, name):
    fn, query, ordered = QUERIES[name]
    oracle.compare(fn(spark, odd), query, odd, ordered=ordered)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_against_reference_sql_sf001(spark, sf001, name):
    fn, query, ordered = QUERIES[name]
    oracle.compare(fn(spark, sf001), query, sf001, ordered=ordered)


def test_refresh_snapshot_counts(spark, odd):
    oracle.compare(refresh.refresh_snapshot(spark, odd), sql.REFRESH_SNAPSHOT, odd)
