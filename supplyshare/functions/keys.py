"""Tax-id normalisation as built-in Column expressions.

A company tax id has 14 digits: an 8-digit firm base, a 4-digit branch number
and 2 check digits.  Registry extracts store the three parts separately and
sometimes lose leading zeros; contract feeds store the whole id, often
punctuated.  Everything here stays inside Spark's generated code (no Python
per row).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Widths of the three parts of a company tax id.
BASE_WIDTH = 8
BRANCH_WIDTH = 4
CHECK_WIDTH = 2
TAX_ID_WIDTH = BASE_WIDTH + BRANCH_WIDTH + CHECK_WIDTH

# Supplier kind that marks a company in the contract feed.
COMPANY_KIND = "PJ"

# Weights of the public check-digit rule for 14-digit company ids: the first
# weights the 12 leading digits, the second the 12 leading digits plus the
# first check digit.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_key(c: ColumnOrName, width: int) -> Column:
    """Cast to text and left-pad with '0' to ``width``.

    Longer values keep their first ``width`` characters, and nothing is
    trimmed, so ``' 12'`` pads to ``'00000 12'``.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def compose_tax_id(base: ColumnOrName, branch: ColumnOrName, check: ColumnOrName) -> Column:
    """Concatenate the padded base, branch and check digits; null if any part is null."""
    return F.concat(
        pad_key(base, BASE_WIDTH),
        pad_key(branch, BRANCH_WIDTH),
        pad_key(check, CHECK_WIDTH),
    )


def normalize_flag(c: ColumnOrName) -> Column:
    """Remove outer spaces (spaces only, not tabs) and upper-case."""
    return F.upper(F.trim(_col(c)))


def only_digits(c: ColumnOrName) -> Column:
    """Keep ASCII 0-9 only, reading null as ''. Full-width and other digits are dropped."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def supplier_tax_id(
    kind: ColumnOrName = "tipoPessoa",
    identifier: ColumnOrName = "niFornecedor",
    company_kind: str = COMPANY_KIND,
) -> Column:
    """The 14 digits of a company supplier id, else null.

    The kind is upper-cased but not trimmed (``' PJ'`` is not a company), and
    the id must hold exactly 14 ASCII digits once everything else is removed.
    """
    digits = only_digits(identifier)
    return F.when(
        (F.upper(_col(kind)) == company_kind) & (F.length(digits) == TAX_ID_WIDTH),
        digits,
    )


def _digit(c: Column, position: int) -> Column:
    return F.substring(c, position, 1).cast("int")


def _check_digit(weighted_sum: Column) -> Column:
    remainder = F.pmod(weighted_sum, F.lit(11))
    return F.when(remainder < 2, F.lit(0)).otherwise(F.lit(11) - remainder)


def tax_id_check_digits_valid(c: ColumnOrName) -> Column:
    """True when a 14-digit id carries the check digits of the public rule."""
    tax_id = _col(c)
    first = _check_digit(
        reduce(
            lambda acc, term: acc + term,
            [_digit(tax_id, i + 1) * w for i, w in enumerate(FIRST_CHECK_WEIGHTS)],
        )
    )
    leading = [_digit(tax_id, i + 1) for i in range(12)] + [first]
    second = _check_digit(
        reduce(lambda acc, term: acc + term, [d * w for d, w in zip(leading, SECOND_CHECK_WEIGHTS)])
    )
    return (_digit(tax_id, 13) == first) & (_digit(tax_id, 14) == second)
