"""Aggregate-before-join paths: same answers as aggregating matched rows, and safe with a hot supplier."""

import contextlib
import io

import pytest

import oracle
from builders import company, contract, establishment, regime, write_inputs
from supplyshare.operators import kpis
from supplyshare.operators.matching import as_totals
from supplyshare.plans import analytics
from supplyshare.plans import reference_sql as sql
from supplyshare.plans.analytics import buyer_keys
from supplyshare.plans.stages import Stages

BREAKDOWNS = {
    "by_state": (kpis.by_state, None),
    "top_activities": (kpis.top_activities, None),
    "top_buyers": (kpis.top_buyers, "buyers"),
    "daily_series": (kpis.daily_series, "day"),
    "by_supplier": (kpis.by_supplier, None),
    "by_municipality": (kpis.by_municipality, None),
    "top_suppliers_per_state": (kpis.top_suppliers_per_state, None),
}


@pytest.mark.parametrize("name", sorted(BREAKDOWNS))
def test_totals_match_matched_rows(spark, odd, name):
    fn, keys = BREAKDOWNS[name]
    s = Stages(spark, odd)
    key_columns = {"buyers": buyer_keys(), "day": kpis.day_text_key(), None: None}[keys]
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))

    assert rows(fn(s.totals(key_columns))) == rows(fn(as_totals(s.matched)))


def hot_supplier_inputs(spark):
    # made-up registry of 30 suppliers; supplier 1 wins a third of all contracts
    rows = {"tax_regime": [], "companies": [], "establishments": []}
    contracts = []
    for i in range(1, 31):
        base = f"{i:08d}"
        rows["tax_regime"].append(regime(base))
        rows["companies"].append(company(base))
        rows["establishments"].append(establishment(base, state="SP" if i % 2 else "RJ"))
        contracts += [contract(f"{base}000100", value=f"{i}.50", control=f"C-{i}-{j}") for j in range(20)]
    contracts += [contract("00000001000100", value="1.00", control=f"H-{j}") for j in range(300)]
    return write_inputs(spark, contracts=contracts, **rows)


def test_hot_supplier_answers_are_exact(spark):
    folder = hot_supplier_inputs(spark)
    oracle.compare(analytics.kpi_by_state(spark, folder), sql.KPI_BY_STATE, folder)
    oracle.compare(analytics.kpi_participation(spark, folder), sql.KPI_PARTICIPATION, folder)
    oracle.compare(analytics.kpi_by_supplier(spark, folder), sql.KPI_BY_SUPPLIER, folder)


def test_contracts_are_reduced_before_the_first_shuffle(spark, tiny):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        analytics.kpi_by_state(spark, tiny).explain()
    lines = buf.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "tipoPessoa" in line)
    exchange = max(i for i in range(scan) if "Exchange" in lines[i])
    between = "\n".join(lines[exchange:scan])
    assert "partial_count" in between and "partial_sum" in between
