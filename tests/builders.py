"""Build small input tables for tests, with the declared schemas.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import tempfile

from supplyshare.tables import SCHEMAS, table_path

EMPTY = {name: [] for name in SCHEMAS}


def contract(ni, kind="PJ", value="100.00", day="2026-03-01T10:00:00", buyer=("11111111000111", "Buyer A"),
             control="C-1", updated="2026-03-02T00:00:00", seq=1, uf="SP", sphere="F"):
    from decimal import Decimal

    return (
        control, 2026, seq, kind, ni, "Supplier", None,
        Decimal(value) if value is not None else None,
        None, None, None, day, updated, "object",
        (buyer[0], buyer[1], "E", sphere), (uf, "City", "1", "Unit"),
    )


def establishment(base, branch="0001", check="00", status="1", activity="0000001", state="SP", city="0001"):
    row = [None] * 23
    row[0], row[1], row[2], row[3], row[11], row[19], row[20] = base, branch, check, status, activity, state, city
    return tuple(row)


def company(base, name="Firm"):
    return (base, name, "2135", "50", "1000,00", "01", None)


def regime(base, flag="S"):
    return (base, "S", "20200101", "00000000", flag, "20200101", "00000000")


def write_inputs(spark, **tables) -> str:
    """Write the given rows (empty tables for the rest) to a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="supplyshare-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder
