"""Reading ZIP archives as extract lines, with made-up archives built here."""

import codecs
import zipfile

import pytest

from supplyshare.sources.archives import NoReadableArchiveError, _split_lines, read_zip_archives


class _Stream:
    def __init__(self, data, step):
        self.data, self.pos, self.step = data, 0, step

    def read(self, n):
        n = min(n, self.step)
        out = self.data[self.pos:self.pos + n]
        self.pos += len(out)
        return out


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_split_lines_across_chunks(step):
    data = b'"a";"b"\r\n\n"c"\n"d"'
    assert list(_split_lines(_Stream(data, step), chunk=step)) == [b'"a";"b"', b"", b'"c"', b'"d"']
    wide = codecs.BOM_UTF16_LE + "x\ny\n".encode("utf-16-le")
    assert list(_split_lines(_Stream(wide, step), chunk=step)) == [
        codecs.BOM_UTF16_LE + "x".encode("utf-16-le"),
        "y".encode("utf-16-le"),
    ]


def test_read_archives_skips_and_reports_corrupt_ones(spark, tmp_path):
    # made-up archive contents
    good = tmp_path / "emp.zip"
    with zipfile.ZipFile(good, "w") as zf:
        zf.writestr("K0.EMPRECSV", '"1";"A"\n"2";"B"\n'.encode("latin-1"))
        zf.writestr("K0.ESTABELE", codecs.BOM_UTF16_LE + '"1"\n"2"\n'.encode("utf-16-le"))
    # made-up corrupt archive: bytes that are not a zip file
    bad = tmp_path / "bad.zip"
    bad.write_bytes(b"not a zip file at all")
    lines, failures = read_zip_archives(spark, [str(good), str(bad)])
    got = sorted((r.member, r.line_no, bytes(r.raw)) for r in lines.collect())
    assert got == [
        ("K0.EMPRECSV", 1, b'"1";"A"'),
        ("K0.EMPRECSV", 2, b'"2";"B"'),
        ("K0.ESTABELE", 1, codecs.BOM_UTF16_LE + '"1"'.encode("utf-16-le")),
        ("K0.ESTABELE", 2, '"2"'.encode("utf-16-le")),
    ]
    assert [(r.archive, r.member) for r in failures.collect()] == [("bad.zip", None)]
    with pytest.raises(NoReadableArchiveError):
        read_zip_archives(spark, [str(bad)])


def test_a_damaged_member_gives_no_lines(spark, tmp_path):
    # made-up archive with one stored member, damaged in the middle
    path = tmp_path / "part.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("K0.EMPRECSV", b'"1";"A"\n' * 50_000)
        zf.writestr("K1.EMPRECSV", b'"2";"B"\n')
    data = bytearray(path.read_bytes())
    data[200_000] ^= 0xFF
    path.write_bytes(data)
    lines, failures = read_zip_archives(spark, [str(path)])
    assert [(r.member, bytes(r.raw)) for r in lines.collect()] == [("K1.EMPRECSV", b'"2";"B"')]
    assert [r.member for r in failures.collect()] == ["K0.EMPRECSV"]
