"""Edge cases of matching, participation and rankings, on small tables built here."""

from decimal import Decimal

import pytest

from builders import company, contract, establishment, regime, write_inputs
from supplyshare.operators.joins import broadcast_if_small
from supplyshare.plans import analytics, reports

SUPPLIER = "00000123000105"


def registry_rows(base="123", copies=1):
    return dict(
        tax_regime=[regime(base)],
        companies=[company(base)] * copies,
        establishments=[establishment(base, "1", "5", activity="0000001")],
    )


def test_registry_filters_flags_status_and_pads_keys(spark):
    folder = write_inputs(
        spark,
        tax_regime=[regime("00000001", " s "), regime("2", "N"), regime("3", None), regime("4", "S")],
        companies=[company("1"), company("2"), company("3"), company("00000004")],
        establishments=[
            establishment("1", status=" 1 "),
            establishment("2"),
            establishment("3"),
            establishment("4", status="01"),
            establishment("4", branch="0002", status="2"),
        ],
    )
    rows = analytics.build_active_registry(spark, folder).collect()
    assert [(r.tax_id, r.status, r.segment_flag) for r in rows] == [("00000001000100", " 1 ", "S")]


def test_repeated_registry_id_doubles_matches(spark):
    folder = write_inputs(spark, contracts=[contract(SUPPLIER)], **registry_rows(copies=2))
    row = analytics.kpi_participation(spark, folder).collect()[0]
    assert (row.segment_contracts, row.total_contracts, row.share_contracts) == (2, 1, 2.0)
    assert analytics.match_contracts_registry(spark, folder).count() == 2


def test_no_eligible_contracts(spark):
    folder = write_inputs(spark, contracts=[contract(SUPPLIER, kind="PF")], **registry_rows())
    row = analytics.kpi_participation(spark, folder).collect()[0]
    assert row.segment_contracts == 0 and row.total_contracts == 0 and row.share_contracts == 0.0
    assert row.segment_value is None and row.total_value is None and row.share_value is None
    assert reports.report_share_slices(spark, folder).count() == 0


def test_positive_total_and_no_matches(spark):
    folder = write_inputs(spark, contracts=[contract("99999999000199")], **registry_rows())
    row = analytics.kpi_participation(spark, folder).collect()[0]
    assert row.share_contracts == 0.0 and row.segment_value is None and row.share_value is None
    assert row.total_value == Decimal("100.0000")


def test_matches_with_null_values(spark):
    folder = write_inputs(spark, contracts=[contract(SUPPLIER, value=None)], **registry_rows())
    row = analytics.kpi_participation(spark, folder).collect()[0]
    assert row.segment_value == Decimal("0") and row.total_value == Decimal("0") and row.share_value == 0.0


def test_lookup_fallback_and_repeated_codes(spark):
    base = registry_rows()
    folder = write_inputs(spark, contracts=[contract(SUPPLIER)], activities=[("0000009", "Other")], **base)
    assert [r.activity_description for r in analytics.match_contracts_registry(spark, folder).collect()] == [
        "0000001"
    ]
    folder = write_inputs(
        spark, contracts=[contract(SUPPLIER)], activities=[("0000001", "A"), ("0000001", None)], **base
    )
    got = sorted(r.activity_description for r in analytics.match_contracts_registry(spark, folder).collect())
    assert got == ["0000001", "A"]
    assert analytics.kpi_participation(spark, folder).collect()[0].segment_contracts == 2


def test_one_buyer_under_two_names_gives_two_rows(spark):
    contracts = [contract(SUPPLIER, buyer=("1", "Agency")), contract(SUPPLIER, buyer=("1", "AGENCY "))]
    folder = write_inputs(spark, contracts=contracts, **registry_rows())
    assert analytics.kpi_top_buyers(spark, folder).count() == 2
    assert analytics.participation_by_buyer(spark, folder).count() == 1
    variants = analytics.buyer_name_variants(spark, folder).collect()
    assert variants[0].names == ["AGENCY ", "Agency"]


def test_top_k_tie_goes_to_lower_key(spark):
    rows = {"tax_regime": [], "companies": [], "establishments": []}
    contracts = []
    for i in range(52):
        base = str(100 + i)
        rows["tax_regime"].append(regime(base))
        rows["companies"].append(company(base))
        rows["establishments"].append(establishment(base, activity=f"{i:07d}"))
        contracts.append(contract(f"{int(base):08d}000100", value="10.00"))
    folder = write_inputs(spark, contracts=contracts, **rows)
    codes = [r.activity_code for r in analytics.kpi_top_activities(spark, folder).collect()]
    assert codes == [f"{i:07d}" for i in range(50)]


def test_share_slices_label_uses_clamped_share(spark):
    # 1 matched contract out of 20,000 gives a share of 0.00005
    contracts = [contract(SUPPLIER)] + [contract("99999999000199")] * 19999
    folder = write_inputs(spark, contracts=contracts, **registry_rows())
    slices = {(r.measure, r.slice): r for r in reports.report_share_slices(spark, folder).collect()}
    assert slices[("contracts", "segment")].pct_label == "0.010%"
    assert slices[("contracts", "segment")].amount_label == "1 com MEI"
    assert slices[("contracts", "other")].amount_label == "20,000 contratos"
    cards = {r.card: r.value_text for r in reports.report_headline_cards(spark, folder).collect()}
    assert cards["share_contracts"] == "0.0050%"
    assert cards["segment_contracts"] == "1"


def test_daily_series_fails_on_invalid_day(spark):
    folder = write_inputs(spark, contracts=[contract(SUPPLIER, day="2026-02-30T00:00:00")], **registry_rows())
    with pytest.raises(Exception):
        analytics.kpi_daily_series(spark, folder).collect()


def test_missing_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="companies"):
        analytics.build_active_registry(spark, str(tmp_path))


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, 100) is not small
    assert broadcast_if_small(small, 5) is small


def test_broadcast_check_is_repeated_when_the_file_changes(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(3).write.parquet(path)
    assert broadcast_if_small(spark.read.parquet(path), 5) is not spark.read.parquet(path)
    first = spark.read.parquet(path)
    assert broadcast_if_small(first, 5) is not first
    spark.range(10).write.mode("append").parquet(path)
    grown = spark.read.parquet(path)
    assert broadcast_if_small(grown, 5) is grown


def test_missing_tables_are_all_named(spark, tmp_path):
    from supplyshare.tables import MissingTableError, require_tables

    spark.range(1).write.parquet(str(tmp_path / "companies.parquet"))
    with pytest.raises(MissingTableError, match="establishments, tax_regime"):
        require_tables(spark, str(tmp_path), ["companies", "establishments", "tax_regime"])
    with pytest.raises(MissingTableError, match="contracts"):
        require_tables(spark, f"file:{tmp_path}", ["companies", "contracts"])
