"""Extract decoding and parsing against a brute-force parse with Python's csv module."""

import codecs
import csv
import io
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from builders import write_inputs
from supplyshare.sources import extracts
from supplyshare.tables import ESTABLISHMENT_COLUMNS, Inputs


def brute_force(base_dir):
    """Per member: encoding, and (first line, fields) of every record, parsed from the whole file."""
    t = pq.read_table(f"{base_dir}/extract_lines.parquet").to_pandas()
    out = {}
    for member, g in t.groupby("member"):
        g = g.sort_values("line_no")
        raws = list(g["raw"])
        first = raws[0]
        if first.startswith(codecs.BOM_UTF16_LE):
            enc = "UTF-16LE"
        elif first.startswith(codecs.BOM_UTF8):
            enc = "UTF-8"
        else:
            try:
                for r in raws:
                    r.decode("utf-8")
                enc = "UTF-8" if any(b > 127 for r in raws for b in r) else "ISO-8859-1"
            except UnicodeDecodeError:
                enc = "ISO-8859-1"
        texts = [r.decode({"UTF-16LE": "utf-16-le", "UTF-8": "utf-8"}.get(enc, "latin-1")) for r in raws]
        if enc != "ISO-8859-1":
            texts[0] = texts[0].lstrip("﻿")
        line_nos = list(g["line_no"])
        reader = csv.reader(io.StringIO("\n".join(texts)), delimiter=";", quotechar='"', doublequote=True)
        records, prev = [], 0
        for row in reader:
            start = prev + 1
            prev = reader.line_num
            if row:
                records.append((int(line_nos[start - 1]), [v if v != "" else None for v in row]))
        out[member] = (enc, texts, records)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, brute_force(base)


def test_decoding(spark, dataset):
    base, expected = dataset
    got = extracts.decode_lines(Inputs(spark, base).extract_lines).collect()
    assert not any("�" in r.text for r in got)
    for r in got:
        enc, texts, _ = expected[r.member]
        assert r.encoding == enc
        assert r.text == texts[r.line_no - 1]


@pytest.mark.parametrize("kind", ["companies", "establishments", "tax_regime", "activities"])
def test_loaders(spark, dataset, kind):
    base, expected = dataset
    table, rejected = extracts.load_extract(Inputs(spark, base).extract_lines, kind, require=kind != "activities")
    columns, width, encoding = extracts.LAYOUTS[kind]
    want_ok, want_bad = set(), set()
    for member, (found, _, records) in expected.items():
        chosen = {
            "companies": "EMPRECSV" in member,
            "establishments": "ESTABELE" in member,
            "tax_regime": "SIMPLES" in member,
            "activities": "CNAE" in member.upper() and not member.endswith(".zip"),
        }[kind]
        if not chosen:
            continue
        w = width or max(Counter(len(f) for _, f in records).items(), key=lambda kv: (kv[1], kv[0]))[0]
        for line_no, fields in records:
            if encoding == "ISO-8859-1" and found == "UTF-8":
                fields = [f and f.encode().decode("latin-1") for f in fields]
            if len(fields) == w:
                padded = fields + [None] * (len(columns) - len(fields))
                want_ok.add((member, line_no, *padded[: len(columns)]))
            else:
                want_bad.add((member, line_no, len(fields), w))
    got_ok = {tuple(r) for r in table.collect()}
    got_bad = {(r.member, r.line_no, r.n_fields, r.expected_fields) for r in rejected.collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_quarantine_matches_modal_width(spark, dataset):
    base, expected = dataset
    got = {tuple(r) for r in extracts.malformed_records(Inputs(spark, base).extract_lines)
           .select("member", "line_no", "n_fields", "expected_fields").collect()}
    want = set()
    for member, (_, _, records) in expected.items():
        if not any(p in member for p in ("EMPRECSV", "ESTABELE", "SIMPLES")) and "CNAE" not in member.upper():
            continue
        w = max(Counter(len(f) for _, f in records).items(), key=lambda kv: (kv[1], kv[0]))[0]
        want |= {(member, ln, len(f), w) for ln, f in records if len(f) != w}
    assert got == want


def _lines_of(member, text_lines, encoding):
    rows = []
    for i, line in enumerate(text_lines, start=1):
        data = line.encode(encoding)
        if i == 1 and encoding == "utf-16-le":
            data = codecs.BOM_UTF16_LE + data
        rows.append(("a.zip", member, i, bytearray(data)))
    return rows


def test_same_record_in_three_encodings(spark):
    # made-up establishment records, one with a quoted line break and a quoted ';'
    record = ['"1"', '"0001"', '"01"', '"1"', '"AÇÃO; LTDA"'] + ['"x"'] * 17 + ['"say ""hi"""']
    text_lines = [";".join(record), "", ";".join(record[:4]) + ';"LINE', 'BREAK";' + ";".join(record[5:])]
    rows = []
    for enc, name in (("latin-1", "E1.ESTABELE"), ("utf-8", "E2.ESTABELE"), ("utf-16-le", "E3.ESTABELE")):
        rows += _lines_of(name, text_lines, enc)
    folder = write_inputs(spark, extract_lines=rows)
    table, rejected = extracts.load_extract(Inputs(spark, folder).extract_lines, "establishments")
    got = defaultdict(list)
    for r in table.collect():
        got[r.member].append(tuple(r)[2:])
    assert rejected.count() == 0
    assert got["E1.ESTABELE"] == got["E2.ESTABELE"] == got["E3.ESTABELE"]
    first, second = sorted(got["E1.ESTABELE"])
    assert len(first) == len(ESTABLISHMENT_COLUMNS)
    assert "AÇÃO; LTDA" in first and 'say "hi"' in first
    assert "LINE\nBREAK" in second


def test_no_matching_file_is_an_error(spark):
    folder = write_inputs(spark, extract_lines=[("a.zip", "X.SIMPLES", 1, bytearray(b'"1";"S"'))])
    lines = Inputs(spark, folder).extract_lines
    with pytest.raises(extracts.NoMatchingFilesError):
        extracts.load_extract(lines, "companies")
    table, _ = extracts.load_extract(lines, "activities", require=False)
    assert table.columns[-2:] == ["code", "description"] and table.count() == 0


def test_undecodable_file_is_an_error(spark):
    # a UTF-16LE file whose second line has an odd number of bytes
    rows = [("a.zip", "X.ESTABELE", 1, bytearray(codecs.BOM_UTF16_LE + '"1"'.encode("utf-16-le"))),
            ("a.zip", "X.ESTABELE", 2, bytearray(b'"1"'))]
    folder = write_inputs(spark, extract_lines=rows)
    with pytest.raises(extracts.UndecodableFileError):
        extracts.decode_lines(Inputs(spark, folder).extract_lines).collect()


def test_record_spanning_blocks(spark):
    # made-up lines: with a block of 2 lines, the quoted line break crosses a block edge
    text = ['"1";"a"', '"2";"b', 'c"', '"3";"d"', "", '"4";"e', "", 'f"']
    rows = [("a.zip", "X.CNAECSV", i, bytearray(t.encode("latin-1"))) for i, t in enumerate(text, start=1)]
    folder = write_inputs(spark, extract_lines=rows)
    decoded = extracts.decode_lines(Inputs(spark, folder).extract_lines)
    got = sorted((r.line_no, r.text) for r in extracts.assemble_records(decoded, block_lines=2).collect())
    assert got == [(1, '"1";"a"'), (2, '"2";"b\nc"'), (4, '"3";"d"'), (6, '"4";"e\n\nf"')]


def test_shards_by_pattern(spark, sf001):
    got = extracts.shard_inventory(Inputs(spark, sf001).extract_lines, ("companies",)).collect()
    t = pq.read_table(f"{sf001}/extract_lines.parquet").to_pandas()
    assert {r.member: r.n_lines for r in got} == t.groupby("member").size().to_dict()
    with pytest.raises(extracts.NoMatchingFilesError):
        extracts.shard_inventory(Inputs(spark, sf001).extract_lines.where("member = 'none'"), ("companies",))


def test_store_extract_and_quarantine(spark, sf001, tmp_path):
    from supplyshare.plans.loading import store_extract, store_quarantine
    from supplyshare.sources.storage import latest_snapshot

    out = str(tmp_path / "tables")
    counts = store_extract(spark, sf001, "establishments", out)
    table, rejected = extracts.load_extract(Inputs(spark, sf001).extract_lines, "establishments")
    assert counts == {"accepted": table.count(), "rejected": rejected.count()}
    first = latest_snapshot(spark, f"{out}/establishments")
    assert first.read("establishments").count() == counts["accepted"]
    again = store_extract(spark, sf001, "establishments", out)
    second = latest_snapshot(spark, f"{out}/establishments")
    assert second.run != first.run
    assert second.read("establishments").count() == again["accepted"] == counts["accepted"]
    assert first.read("establishments").count() == counts["accepted"]
    n = store_quarantine(spark, sf001, f"{out}/quarantine")
    stored = latest_snapshot(spark, f"{out}/quarantine").read("quarantine")
    assert stored.count() == n and "text" in stored.columns


def test_many_files_join_their_encodings(spark, odd):
    lines = Inputs(spark, odd).extract_lines
    small = sorted(tuple(r) for r in extracts.decode_lines(lines).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = sorted(tuple(r) for r in extracts.decode_lines(lines).collect())
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined == small


def test_quotes_are_counted_across_blocks(spark, sf001):
    decoded = extracts.decode_lines(Inputs(spark, sf001).extract_lines)
    whole = sorted(tuple(r) for r in extracts.assemble_records(decoded).collect())
    blocked = sorted(tuple(r) for r in extracts.assemble_records(decoded, block_lines=64).collect())
    assert whole == blocked


def test_unclosed_quote_rejects_the_rest_of_its_file_only(spark):
    # made-up records; the third line of the first file lacks a quote
    text = ['"1";"a"', '"2";"b\n', 'c"', '"3";"d', *[f'"{k}";"x"' for k in range(4, 1000)]]
    rows = [("a.zip", name, i, bytearray(t.encode())) for name in ("X.CNAECSV", "Y.CNAECSV") for i, t in enumerate(text, 1) if name[0] == "X" or i != 4]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, raw binary")
    table, rejected = extracts.load_extract(lines, "activities")
    accepted = sorted((r.member[0], r.code) for r in table.collect())
    assert accepted == sorted([("X", "1"), ("X", "2"), ("Y", "1"), ("Y", "2"), *[("Y", str(k)) for k in range(4, 1000)]])
    assert [(r.member[0], r.line_no, r.text) for r in rejected.collect()] == [("X", 4, None)]
    # No step collects the lines behind the open quote.
    parts = extracts.assemble_records(lines.withColumn("text", lines["raw"].cast("string")), most_bytes=8)
    assert {(r.member[0], r.line_no): r.text for r in parts.collect() if r.line_no in (2, 4)} == {("X", 2): None, ("Y", 2): None, ("X", 4): None}


def test_companies_are_read_as_latin1(spark):
    # made-up record in UTF-8, which the publisher's layout does not allow for
    rows = [("a.zip", "K.EMPRECSV", 1, bytearray('"1";"AÇÃO";"2135";"50";"1,00";"01";""'.encode()))]
    table, _ = extracts.load_extract(spark.createDataFrame(rows, "archive string, member string, line_no long, raw binary"), "companies")
    assert table.first().legal_name == "AÇÃO".encode().decode("latin-1")


def test_very_long_field_loads(spark):
    # made-up record with a field of a million characters
    fields = ["1", "A" * 999_998 + '""', *["x"] * 5]
    raw = ";".join(f'"{f}"' for f in fields).encode()
    lines = spark.createDataFrame([("a.zip", "K.EMPRECSV", 1, bytearray(raw))], "archive string, member string, line_no long, raw binary")
    table, rejected = extracts.load_extract(lines, "companies")
    assert len(table.first()["legal_name"]) == 999_999
    assert rejected.count() == 0
