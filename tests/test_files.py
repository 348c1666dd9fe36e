"""Extract files on disk: discovery, mixed encodings, positional layouts and CSV edge cases (made-up rows)."""

import codecs

import pytest

from supplyshare.sources import extracts
from supplyshare.sources.files import find_shards, load_extract_files, load_lookup_files, read_csv_extract, read_file_lines
from supplyshare.tables import COMPANY_COLUMNS


def write(path, lines, encoding, bom=b""):
    sep = "\n".encode(encoding)
    path.write_bytes(bom + sep.join(line.encode(encoding) for line in lines) + sep)


def test_find_shards_requires_a_match(spark, tmp_path):
    (tmp_path / "K0.EMPRECSV").write_text("x")
    assert [p.rsplit("/", 1)[-1] for p in find_shards(spark, str(tmp_path), "EMPRECSV")] == ["K0.EMPRECSV"]
    with pytest.raises(extracts.NoMatchingFilesError):
        find_shards(spark, str(tmp_path), "ESTABELE")


def test_companies_of_two_widths(spark, tmp_path):
    # made-up company records in two widths
    seven = ['"1";"AÇÃO; LTDA";"2135";"50";"1,00";"01";"X"', '"2";"B";"2135";"50";"1,00";"01";""',
             '"3";"short"']
    six = ['"4";"say ""hi""";"2135";"50";"1,00";"01"', '"5";"back\\";"2135";"50";"1,00";"01"']
    write(tmp_path / "K0.EMPRECSV", seven, "latin-1")
    write(tmp_path / "K1.EMPRECSV", six, "latin-1")
    table, rejected = load_extract_files(spark, str(tmp_path), "companies")
    rows = {r.base_id: r for r in table.collect()}
    assert table.columns[2:] == list(COMPANY_COLUMNS)
    assert rows["1"].legal_name == "AÇÃO; LTDA" and rows["1"].federal_entity == "X"
    assert rows["2"].federal_entity is None
    assert rows["4"].legal_name == 'say "hi"' and rows["4"].federal_entity is None
    assert rows["5"].legal_name == "back\\"
    assert [(r.member, r.line_no, r.n_fields) for r in rejected.collect()] == [("K0.EMPRECSV", 3, 2)]


def test_large_files_are_read_in_splits(spark, tmp_path):
    # made-up lines of very different lengths; the UTF-16 file has characters with a byte of 10
    lines = [f"{k};{'Ċx' * (k * k % 90)}" if k % 7 else "" for k in range(3000)]
    for name, encoding, bom in (("a b.ESTABELE", "utf-8", b""), ("W.ESTABELE", "utf-16-le", codecs.BOM_UTF16_LE)):
        write(tmp_path / name, [f"{line}\r" for line in lines], encoding, bom)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    found = read_file_lines(spark, [f"file:{tmp_path}/W.ESTABELE", f"{tmp_path}/a b.ESTABELE"])
    tasks = found.rdd.getNumPartitions()
    rows = sorted((r.member, r.line_no, bytes(r.raw)) for r in found.collect())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wide = [(codecs.BOM_UTF16_LE if k == 0 else b"") + line.encode("utf-16-le") for k, line in enumerate(lines)]
    assert rows == [(name, k, raw) for name, raws in (("W.ESTABELE", wide), ("a b.ESTABELE", [x.encode() for x in lines])) for k, raw in enumerate(raws, 1)]
    assert tasks > 10


def test_lookup_is_optional(spark, tmp_path):
    empty = load_lookup_files(spark, str(tmp_path))
    assert empty.columns == ["code", "description"] and empty.count() == 0
    write(tmp_path / "F.K00.CNAECSV", ['"0111301";"Cultivo"'], "latin-1")
    (tmp_path / "Cnaes.zip").write_bytes(b"not read")
    assert [tuple(r) for r in load_lookup_files(spark, str(tmp_path)).collect()] == [("0111301", "Cultivo")]


def test_csv_reader_rejects_wrong_widths_whatever_is_selected(spark, tmp_path):
    lines = ['"1";"a";"x"', '"2";"b";"y"', '"3";"c";"z"', '"4";"d"', '"5";"e";"v";"w"']
    write(tmp_path / "T.SIMPLES", lines, "latin-1")
    good, rejected = read_csv_extract(spark, [str(tmp_path / "T.SIMPLES")], ["a", "b", "c"])
    assert good.count() == 3 and good.select("a").count() == 3
    assert rejected.count() == 2
