"""Feed landing and request audit against a brute-force pass over the response log in Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import write_inputs
from supplyshare.sources import feed
from supplyshare.tables import Inputs


def brute_force(base_dir):
    t = pq.read_table(f"{base_dir}/feed_pages.parquet").to_pylist()
    records = {}
    audit = defaultdict(lambda: {"requests": 0, "failures": 0, "size_changes": 0, "fetch": []})
    for r in t:
        key = (r["collector"], r["data_inicial"])
        a = audit[key]
        a["requests"] += 1
        s = r["http_status"]
        a["failures"] += s is None or s not in (200, 204)
        a["size_changes"] += s == 400 and "tamanhoPagina" in (r["body"] or "")
        a["fetch"].append(r["fetched_at"])
        if s == 200 and r["body"] is not None:
            body = json.loads(r["body"], parse_float=Decimal)
            for i, rec in enumerate(body["data"]):
                offset = (r["pagina"] - 1) * r["tamanho_pagina"] + i
                records[(r["collector"], r["data_inicial"], offset)] = rec
    return records, audit


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_collect_matches_brute_force(spark, data_root, name):
    base = f"{data_root}/{name}"
    records, _ = brute_force(base)
    got = {(r.collector, r.request_day.strftime("%Y%m%d"), r.record_offset): r
           for r in feed.collect_contracts(Inputs(spark, base).feed_pages).collect()}
    assert set(got) == set(records)
    for key, rec in records.items():
        row = got[key]
        assert row.numeroControlePNCP == rec["numeroControlePNCP"]
        assert row.niFornecedor == rec["niFornecedor"]
        v = rec["valorGlobal"]
        assert row.valorGlobal == (None if v is None else Decimal(v).quantize(Decimal("0.0001")))
        assert row.buyer_name == (rec.get("orgaoEntidade") or {}).get("razaoSocial")


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_audit_matches_brute_force(spark, data_root, name):
    base = f"{data_root}/{name}"
    records, audit = brute_force(base)
    per_day = defaultdict(int)
    for c, d, _ in records:
        per_day[(c, d)] += 1
    got = feed.request_audit(Inputs(spark, base).feed_pages).collect()
    assert len(got) == len(audit)
    for r in got:
        key = (r.collector, r.request_day.strftime("%Y%m%d"))
        a = audit[key]
        assert (r.requests, r.failures, r.size_changes) == (a["requests"], a["failures"], a["size_changes"])
        assert r.records == per_day[key]


def _page(data, remaining=0):
    return json.dumps({"data": data, "paginasRestantes": remaining}, ensure_ascii=False)


def test_overlapping_page_sizes_land_each_record_once(spark):
    # made-up responses: page 2 at size 2 is rejected, then re-read at size 1 from the same page number
    recs = [{"numeroControlePNCP": f"N{i}", "valorGlobal": 1.5 + i, "tipoPessoa": "PJ",
             "niFornecedor": "00.000.001/0001-00", "orgaoEntidade": {"cnpj": "1", "razaoSocial": "Órgão"}}
            for i in range(4)]
    at = datetime(2026, 1, 1)
    pages = [
        ("c", "20260101", "20260101", 1, 2, 1, 200, _page(recs[0:2], 1), at),
        ("c", "20260101", "20260101", 2, 2, 1, 400, '{"message": "tamanhoPagina inválido"}', at),
        ("c", "20260101", "20260101", 2, 1, 1, None, None, at),
        ("c", "20260101", "20260101", 2, 1, 2, 200, _page(recs[1:2], 2), at),
        ("c", "20260101", "20260101", 3, 1, 1, 200, _page(recs[2:3], 1), at),
        ("c", "20260101", "20260101", 4, 1, 1, 200, _page(recs[3:4], 0), at),
        ("c", "20260102", "20260102", 1, 2, 1, 204, None, at),
    ]
    folder = write_inputs(spark, feed_pages=pages)
    got = feed.collect_contracts(Inputs(spark, folder).feed_pages).orderBy("record_offset").collect()
    assert [r.numeroControlePNCP for r in got] == ["N0", "N1", "N2", "N3"]
    assert got[0].valorGlobal == Decimal("1.5000") and got[0].buyer_name == "Órgão"
    assert got[0].supplier_tax_id == "00000001000100"
    audit = {r.request_day.day: r for r in feed.request_audit(Inputs(spark, folder).feed_pages).collect()}
    assert (audit[1].requests, audit[1].failures, audit[1].size_changes, audit[1].records) == (6, 2, 1, 4)
    assert (audit[2].requests, audit[2].failures, audit[2].records) == (1, 0, 0)


def test_malformed_body_fails(spark):
    at = datetime(2026, 1, 1)
    folder = write_inputs(spark, feed_pages=[("c", "20260101", "20260101", 1, 2, 1, 200, '{"data": [', at)])
    with pytest.raises(Exception):
        feed.collect_contracts(Inputs(spark, folder).feed_pages).collect()


def test_land_collected_feed_round_trip(spark, odd, tmp_path):
    from supplyshare.plans.feed import land_collected_feed
    from supplyshare.sources.paged_feed import read_landed

    snap = land_collected_feed(spark, odd, str(tmp_path / "landing"))
    landed = read_landed(spark, snap.path("contracts"))
    expected = feed.landed_records(Inputs(spark, odd).feed_pages).drop("collector", "request_day", "record_offset")
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected.select(*landed.columns)).count() == 0
    again = land_collected_feed(spark, odd, str(tmp_path / "landing"))
    assert again.run != snap.run and read_landed(spark, again.path("contracts")).count() == landed.count()


# made-up bodies: empty, blank, with text after the page, and with two pages
@pytest.mark.parametrize("body", ["", "  ", '{"data": []} xyz', '{"data": []}, {"data": []}'])
def test_bodies_that_are_not_one_page_fail(spark, odd, body):
    pages = spark.read.parquet(f"{odd}/feed_pages.parquet").where("http_status = 200").limit(1).withColumn("body", F.lit(body))
    with pytest.raises(Exception, match="one JSON page|MALFORMED_RECORD"):
        feed.response_records(pages).collect()


def test_each_body_is_parsed_once(spark, odd):
    records = feed.response_records(spark.read.parquet(f"{odd}/feed_pages.parquet"))
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 1


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_completeness_matches_brute_force(spark, data_root, name):
    base = f"{data_root}/{name}"
    records, _ = brute_force(base)
    obtained = defaultdict(set)
    for collector, day, offset in records:
        obtained[(collector, day)].add(offset)
    expected, requested = defaultdict(list), defaultdict(list)
    for r in pq.read_table(f"{base}/feed_pages.parquet").to_pylist():
        key = (r["collector"], r["data_inicial"])
        requested[r["collector"]].append(r["data_inicial"])
        body = json.loads(r["body"]) if r["http_status"] == 200 and r["body"] is not None else None
        if r["pagina"] == 1 and (r["http_status"] == 204 or (body is not None and body["data"] == [])):
            expected[key].append(0)
        if body and body["data"] and body["paginasRestantes"] == 0:
            expected[key].append((r["pagina"] - 1) * r["tamanho_pagina"] + len(body["data"]))
    want = {}
    for collector, days in requested.items():
        day, last = (datetime.strptime(d, "%Y%m%d").date() for d in (min(days), max(days)))
        while day <= last:
            key = (collector, day.strftime("%Y%m%d"))
            total = max(expected[key], default=None)
            missing = None if total is None else len(set(range(total)) - obtained[key])
            want[(collector, day)] = (len(obtained[key]), total, missing, missing == 0)
            day += timedelta(days=1)
    got = {(r.collector, r.request_day): tuple(r)[2:] for r in feed.day_completeness(Inputs(spark, base).feed_pages).collect()}
    assert got == want
