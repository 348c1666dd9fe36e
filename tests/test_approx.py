"""Approximate queries against exact answers computed by brute force."""

from collections import defaultdict

import pytest

from supplyshare.plans import analytics


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_value_quantiles_within_rank_tolerance(spark, data_root, name):
    base = f"{data_root}/{name}"
    values = defaultdict(list)
    for r in analytics.match_contracts_registry(spark, base).select("state", "valorGlobal").collect():
        if r.valorGlobal is not None:
            values[r.state].append(float(r.valorGlobal))
    got = {r.state: r for r in analytics.approx_value_quantiles_by_state(spark, base).collect()}
    assert set(got) == set(values)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[state]
        assert row.n_values == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, f"{state}: {est} is not one of the values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_distinct_suppliers_within_five_percent(spark, data_root, name):
    base = f"{data_root}/{name}"
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in analytics.stage_eligible_contracts(spark, base).select("buyer_id", "supplier_tax_id").collect():
        exact[r.buyer_id].add(r.supplier_tax_id)
        counts[r.buyer_id] += 1
    got = analytics.approx_distinct_suppliers_by_buyer(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.eligible_contracts == counts[r.buyer_id]
        assert abs(r.suppliers_estimate - len(exact[r.buyer_id])) <= 0.05 * len(exact[r.buyer_id])
