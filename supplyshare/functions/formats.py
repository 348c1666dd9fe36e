"""Display formatting for report datasets, as built-in Column expressions.

Numbers use '.' for decimals and no thousands separator, except counts, which
use ',' separators.  ``format_number`` rounds the double value the way
Python's fixed-point formatting does, so its commas are removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Currency prefix and the magnitude suffixes of the report (billions,
# millions, thousands).
CURRENCY_PREFIX = "R$ "
BILLION_SUFFIX = " bi"
MILLION_SUFFIX = " mi"
THOUSAND_SUFFIX = " mil"

# Bounds a pie slice share is clamped to, so both slices stay visible.
SHARE_FLOOR = 0.0001
SHARE_CEILING = 0.9999


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(x: ColumnOrName, decimals: int) -> Column:
    """A double with a fixed number of decimals, '.' as the point, no grouping."""
    return F.regexp_replace(F.format_number(_col(x).cast("double"), decimals), ",", "")


def zero_if_missing(x: ColumnOrName) -> Column:
    """Read null and NaN as 0.0."""
    d = _col(x).cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def percent_label(share: ColumnOrName) -> Column:
    """A fraction as a percentage: 4 decimals below 0.01%, 3 below 0.1%, else 2."""
    p = _col(share).cast("double") * 100
    body = F.when(p < 0.01, fixed(p, 4)).when(p < 0.1, fixed(p, 3)).otherwise(fixed(p, 2))
    return F.concat(body, F.lit("%"))


def currency_label(amount: ColumnOrName) -> Column:
    """A money amount with a magnitude suffix: bi and mi with 2 decimals, mil with 1.

    Thresholds are tested on the unrounded value and negative amounts are
    never scaled.
    """
    x = _col(amount).cast("double")
    body = (
        F.when(x >= 1e9, F.concat(fixed(x / 1e9, 2), F.lit(BILLION_SUFFIX)))
        .when(x >= 1e6, F.concat(fixed(x / 1e6, 2), F.lit(MILLION_SUFFIX)))
        .when(x >= 1e3, F.concat(fixed(x / 1e3, 1), F.lit(THOUSAND_SUFFIX)))
        .otherwise(fixed(x, 2))
    )
    return F.concat(F.lit(CURRENCY_PREFIX), body)


def count_label(n: ColumnOrName) -> Column:
    """An integer with ',' thousands separators."""
    return F.format_number(_col(n).cast("long"), 0)


def clamp_share(share: ColumnOrName, lo: float = SHARE_FLOOR, hi: float = SHARE_CEILING) -> Column:
    """Clamp a share into [lo, hi], reading null and NaN as 0 first."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), zero_if_missing(share)))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as doubles; 0 when the denominator is 0, null when either is null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def ratio_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as doubles; null when the denominator is 0 or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def millions(amount: ColumnOrName) -> Column:
    """A money amount in millions, as a double, null read as 0."""
    return F.coalesce(_col(amount).cast("double"), F.lit(0.0)) / 1e6


def label_or_code(description: ColumnOrName, code: ColumnOrName, width: int = 50) -> Column:
    """First ``width`` characters of a description that has a non-blank character, else the code."""
    d = _col(description)
    return F.when(d.rlike(r"(?U)\S"), F.substring(d, 1, width)).otherwise(_col(code))


def clean_label(name: ColumnOrName, width: int = 60) -> Column:
    """Strip outer whitespace (any Unicode space), then keep ``width`` characters; null stays null."""
    stripped = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    return F.substring(stripped, 1, width)
