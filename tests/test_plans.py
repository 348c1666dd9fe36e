"""Physical plan shapes that matter at scale: pruning, broadcasts, top-k, no Python in KPI plans."""

import pytest

from supplyshare.plans import analytics, reports


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


KPI_QUERIES = [
    analytics.kpi_participation,
    analytics.kpi_by_state,
    analytics.kpi_top_activities,
    analytics.kpi_top_buyers,
    analytics.kpi_daily_series,
    analytics.kpi_by_supplier,
    analytics.participation_by_buyer,
    reports.report_top_states,
]


@pytest.mark.parametrize("fn", KPI_QUERIES, ids=lambda f: f.__name__)
def test_kpi_plans_stay_in_the_jvm(spark, tiny, fn):
    text = formatted(fn(spark, tiny))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_contract_scan_reads_only_needed_columns(spark, tiny):
    text = formatted(analytics.kpi_participation(spark, tiny))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "tipoPessoa" in line][0]
    assert "objetoContrato" not in scan and "unidadeOrgao" not in scan


def test_state_figures_read_no_supplier_names(spark, tiny):
    text = formatted(analytics.kpi_by_state(spark, tiny))
    assert "legal_name" not in text and "municipality" not in text


def test_activity_lookup_is_broadcast(spark, tiny):
    text = formatted(analytics.match_contracts_registry(spark, tiny))
    assert "BroadcastExchange" in text


def test_top_k_avoids_a_full_sort(spark, tiny):
    text = formatted(analytics.kpi_top_buyers(spark, tiny))
    assert "TakeOrderedAndProject" in text


def test_top_per_state_limits_before_the_shuffle(spark, tiny):
    text = formatted(analytics.top_suppliers_per_state(spark, tiny))
    assert "WindowGroupLimit" in text


def test_participation_has_no_cross_join(spark, tiny):
    text = formatted(analytics.kpi_participation(spark, tiny))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_results_do_not_depend_on_partition_count(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(analytics.kpi_by_state(spark, tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(analytics.kpi_by_state(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_breakdowns_sum_to_the_segment_totals(spark, odd):
    total = analytics.kpi_participation(spark, odd).first()
    for fn in (analytics.kpi_by_state, analytics.kpi_daily_series, analytics.kpi_by_municipality):
        rows = fn(spark, odd).collect()
        assert sum(r.n_contracts for r in rows) == total.segment_contracts
        assert sum(r.total_value for r in rows) == total.segment_value
