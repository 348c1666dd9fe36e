"""Date handling for publication timestamps.

Feeds write the publication time in several shapes (with or without
milliseconds, with a zone offset, with a space instead of 'T').  The day is
read from the first ten characters as written, so no time-zone conversion can
move a record to another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DAY_FORMAT = "yyyy-MM-dd"

# Length of the trailing window the report calls "six months".
TRAILING_DAYS = 184


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publication_day(c: ColumnOrName = "dataPublicacaoPncp", strict: bool = True) -> Column:
    """Date in the first ten characters.

    With ``strict`` a prefix that is not a valid date fails the job; otherwise
    it gives null.  Null input gives null either way.
    """
    prefix = F.substring(_col(c).cast("string"), 1, 10)
    parsed = F.try_to_date(prefix, DAY_FORMAT)
    if not strict:
        return parsed
    # Fail explicitly, so the rule holds whatever the session's ANSI setting.
    bad = prefix.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid publication date: "), prefix))).otherwise(parsed)


def publication_month(c: ColumnOrName = "dataPublicacaoPncp") -> Column:
    """The 'yyyy-MM' prefix as written."""
    return F.substring(_col(c), 1, 7)


def window_bounds(as_of: dt.date | str, days: int = TRAILING_DAYS) -> tuple[dt.date, dt.date]:
    """Inclusive bounds of the trailing window ending on ``as_of``."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return end - dt.timedelta(days=days), end


def compact_date(c: ColumnOrName) -> Column:
    """A date as yyyyMMdd, the form of request parameters and registry dates."""
    return F.date_format(_col(c), "yyyyMMdd")


def display_date(c: ColumnOrName) -> Column:
    """A date as dd/MM/yyyy, the form shown on the report."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def compact_day(c: ColumnOrName) -> Column:
    """The date in yyyyMMdd text; null for anything else, such as the '00000000' of an absent date."""
    text = _col(c)
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
