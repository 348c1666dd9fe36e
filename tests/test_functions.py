"""Scalar functions on small rows built here, including edge rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyshare.functions.dates import compact_date, publication_day, window_bounds
from supplyshare.functions.formats import clamp_share, clean_label, count_label, currency_label, label_or_code, percent_label, safe_ratio
from supplyshare.functions.keys import compose_tax_id, normalize_flag, pad_key, supplier_tax_id, tax_id_check_digits_valid


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_compose_tax_id_pads_and_propagates_null(spark):
    rows = [("123", "1", "5"), ("00000123", "0001", "05"), (None, "1", "5"), ("123", None, "5")]
    got = one(spark, compose_tax_id("b", "o", "d"), "b string, o string, d string", rows)
    assert got == ["00000123000105", "00000123000105", None, None]


def test_pad_key_truncates_long_values(spark):
    assert one(spark, pad_key("x", 8), "x string", [("123456789",), (" 12",)]) == ["12345678", "00000 12"]


def test_normalize_flag_trims_spaces_only(spark):
    got = one(spark, normalize_flag("f"), "f string", [("S",), (" s ",), ("N",), (None,), ("\ts",)])
    assert got == ["S", "S", "N", None, "\tS"]


@pytest.mark.parametrize(
    "kind, ident, expected",
    [
        ("pj", "12.345.678/0001-90", "12345678000190"),
        ("Pj", " 12345678000190 ", "12345678000190"),
        ("PF", "12345678000190", None),
        (" PJ", "12345678000190", None),
        (None, "12345678000190", None),
        ("PJ", None, None),
        ("PJ", "1234567800019", None),
        ("PJ", "123456780001900", None),
        # full-width digits are dropped, not read as digits
        ("PJ", "１2345678000190", None),
        ("PJ", "１12345678000190", "12345678000190"),
    ],
)
def test_supplier_tax_id(spark, kind, ident, expected):
    got = one(spark, supplier_tax_id("k", "i"), "k string, i string", [(kind, ident)])
    assert got == [expected]


def test_check_digits_rule(spark):
    # 11.222.333/0001-81 is the usual published example of a valid id; the
    # second differs only in its last digit.
    got = one(spark, tax_id_check_digits_valid("t"), "t string", [("11222333000181",), ("11222333000182",)])
    assert got == [True, False]


def test_publication_day_ignores_time_and_offset(spark):
    rows = [("2026-03-01T23:30:00-03:00",), ("2026-03-01 10:00:00",), ("2026-03-01T01:02:03.456",), (None,)]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one(spark, publication_day("p"), "p string", rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2026, 3, 1)] * 3 + [None]


def test_publication_day_strict_fails_on_bad_prefix(spark):
    df = spark.createDataFrame([("2026-13-45T00:00:00",)], "p string").select(publication_day("p"))
    with pytest.raises(Exception):
        df.collect()
    lenient = spark.createDataFrame([("junk",)], "p string").select(publication_day("p", strict=False))
    assert lenient.collect()[0][0] is None


def test_window_bounds_inclusive():
    assert window_bounds("2026-05-10", 184) == (dt.date(2025, 11, 7), dt.date(2026, 5, 10))


def test_percent_label(spark):
    got = one(spark, percent_label("s"), "s double", [(None,), (0.0,), (0.00005,), (0.0005,), (0.1234,)])
    assert got == [None, "0.0000%", "0.0050%", "0.050%", "12.34%"]


def test_currency_label(spark):
    rows = [(0.125,), (1500.0,), (999999.0,), (2.5e6,), (3e9,), (-5000.0,)]
    got = one(spark, currency_label("x"), "x double", rows)
    assert got == ["R$ 0.12", "R$ 1.5 mil", "R$ 1000.0 mil", "R$ 2.50 mi", "R$ 3.00 bi", "R$ -5000.00"]


def test_count_label(spark):
    assert one(spark, count_label("n"), "n long", [(1234567,), (12,)]) == ["1,234,567", "12"]


def test_clamp_share_reads_null_and_nan_as_zero(spark):
    got = one(spark, clamp_share("s"), "s double", [(None,), (float("nan"),), (0.5,), (1.5,), (0.00005,)])
    assert got == [0.0001, 0.0001, 0.5, 0.9999, 0.0001]


def test_safe_ratio(spark):
    rows = [(1, 4), (1, 0), (None, 4), (1, None)]
    assert one(spark, safe_ratio("n", "d"), "n long, d long", rows) == [0.25, 0.0, None, None]


def test_label_or_code(spark):
    rows = [(None, "c1"), ("   ", "c2"), ("x" * 60, "c3"), (" ab ", "c4")]
    got = one(spark, label_or_code("d", "c"), "d string, c string", rows)
    assert got == ["c1", "c2", "x" * 50, " ab "]


def test_clean_label(spark):
    rows = [("  Agency  One  ",), (None,), ("y" * 70,)]
    assert one(spark, clean_label("n"), "n string", rows) == ["Agency  One", None, "y" * 60]


def _python_pct(s):
    p = s * 100
    return (f"{p:.4f}" if p < 0.01 else f"{p:.3f}" if p < 0.1 else f"{p:.2f}") + "%"


def _python_brl(x):
    if x >= 1e9:
        body = f"{x / 1e9:.2f} bi"
    elif x >= 1e6:
        body = f"{x / 1e6:.2f} mi"
    elif x >= 1e3:
        body = f"{x / 1e3:.1f} mil"
    else:
        body = f"{x:.2f}"
    return "R$ " + body


def test_formatters_match_python_fixed_point(spark):
    import random

    rng = random.Random(11)
    shares = [rng.random() ** rng.choice([1, 3, 6]) for _ in range(2000)]
    amounts = [rng.choice([-1, 1]) * 10 ** rng.uniform(-2, 12) for _ in range(2000)]
    df = spark.createDataFrame(list(zip(shares, amounts)), "s double, x double")
    got = df.select("s", "x", percent_label("s").alias("p"), currency_label("x").alias("b")).collect()
    for r in got:
        assert r.p == _python_pct(r.s), r
        assert r.b == _python_brl(r.x), r


def test_publication_day_fails_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2026-02-30T00:00:00",)], "p string").select(publication_day("p"))
        with pytest.raises(Exception, match="invalid publication date"):
            df.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_compact_date(spark):
    row = spark.sql("select date '2026-03-09' as d, cast(null as date) as n").select(compact_date("d"), compact_date("n")).first()
    assert tuple(row) == ("20260309", None)
