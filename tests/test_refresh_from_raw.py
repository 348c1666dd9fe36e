"""A whole run from raw extract lines and feed responses, with counts worked out by hand (all rows are made up)."""

import datetime as dt
import json

import pytest

from builders import write_inputs
from supplyshare.plans.refresh import MANIFEST, run_refresh_from_raw
from supplyshare.sources.storage import latest_snapshot


def lines(member, *texts):
    return [("a.zip", member, k, bytearray(t.encode("latin-1"))) for k, t in enumerate(texts, 1)]


def row(*fields):
    return ";".join(f'"{f}"' for f in fields)


def branch(base, status="1", state="SP"):
    return row(base, "0001", "00", status, *[""] * 7, "0111301", *[""] * 7, state, "0001", "", "")


EXTRACTS = [
    *lines("K0.EMPRECSV", row(1, "A", "", "", "", "", ""), row(2, "B", "", "", "", "", ""), row(2, "too short")),
    *lines("K1.EMPRECSV", row(3, "Line\nbreak".split("\n")[0])[:-1], 'break";"";"";"";"";""'),
    *lines("K0.ESTABELE", branch(1), branch(2, status="2"), branch(3, state="RJ"), "", "x"),
    *lines("SIMPLES", *[row(base, "S", "", "", "S", "", "") for base in (1, 2, 3)]),
    *lines("CNAECSV", row("0111301", "Farming"), row("0111301", "one field too many", "")),
]


def record(supplier, value):
    return {"numeroControlePNCP": supplier, "tipoPessoa": "PJ", "niFornecedor": supplier, "valorGlobal": value, "dataPublicacaoPncp": "2026-03-01T10:00:00",
            "orgaoEntidade": {"cnpj": "9", "razaoSocial": "Buyer"}}


def page(number, size, records, status=200):
    body = None if records is None else json.dumps({"data": records, "paginasRestantes": 0})
    return ("c", "20260301", "20260301", number, size, 1, status, body, dt.datetime(2026, 3, 2))


# Company 1 sells twice, company 3 once, an unknown company once, a person once; one record arrives twice.
SOLD = [record("00000001000100", 10), record("00000001000100", 20), record("00000003000100", 5), record("77777777000100", 65), record("123", 1)]
PAGES = [page(1, 3, SOLD[:3]), page(1, 2, SOLD[:2]), page(2, 3, SOLD[3:]), page(3, 3, None, 204)]

EXPECTED = {
    "companies": (3, 1),
    "establishments": (3, 1),
    "tax_regime": (3, 0),
    "activities": (1, 1),
    "contracts": (5, 0),
    "registry": (2, 0),
    "eligible": (4, 0),
    "matched": (3, 0),
    "kpi_participation": (1, 0),
    "kpi_by_state": (2, 0),
    "kpi_top_activities": (1, 0),
    "kpi_top_buyers": (1, 0),
    "kpi_daily_series": (1, 0),
}


def test_counts_and_figures(spark, tmp_path):
    snap = run_refresh_from_raw(spark, write_inputs(spark, extract_lines=EXTRACTS, feed_pages=PAGES), f"{tmp_path}/out")
    assert {r.table_name: (r.row_count, r.rejected) for r in snap.read(MANIFEST).collect()} == EXPECTED
    share = snap.read("kpi_participation").first()
    assert (share.segment_contracts, share.total_contracts, float(share.share_value)) == (3, 4, 0.35)
    assert sorted(r.line_no for r in snap.read("rejected_companies").collect()) == [3]

    # The order of lines and responses makes no difference.
    shuffled = write_inputs(spark, extract_lines=EXTRACTS[::-1], feed_pages=PAGES[::-1])
    again = run_refresh_from_raw(spark, shuffled, f"{tmp_path}/out")
    assert {r.table_name: (r.row_count, r.rejected) for r in again.read(MANIFEST).collect()} == EXPECTED


def test_a_failure_leaves_the_last_snapshot(spark, tmp_path):
    good = run_refresh_from_raw(spark, write_inputs(spark, extract_lines=EXTRACTS, feed_pages=PAGES), f"{tmp_path}/out")
    # The first set fails while loading, the second only when contracts are analysed.
    missing = write_inputs(spark, extract_lines=[r for r in EXTRACTS if "SIMPLES" not in r[1]], feed_pages=PAGES)
    bad_day = record("00000001000100", 10) | {"dataPublicacaoPncp": "no date"}
    unreadable = write_inputs(spark, extract_lines=EXTRACTS, feed_pages=[page(1, 3, [bad_day])])
    for inputs in (missing, unreadable):
        with pytest.raises(Exception, match="SIMPLES|tax_regime|date"):
            run_refresh_from_raw(spark, inputs, f"{tmp_path}/out")
        assert latest_snapshot(spark, f"{tmp_path}/out").run == good.run
    assert good.read("matched").count() == 3
