"""Matching eligible contracts to the registry.

A matched row is a pair of an eligible contract and a registry row with the
same tax id, repeated once per lookup row for the registry activity code (a
pair with no lookup row appears once).  Bag semantics are kept on purpose:
repeated registry or lookup rows multiply matches.

The lookup is joined to the registry first, behind a size check, so only the
registry (smaller than the contracts) passes through that join, and the big
join is a shuffle join on the tax id.  Eligible rows never carry a null tax
id, so no null-key partition builds up, and a supplier that wins a large share
of contracts is split by adaptive skew handling.

Aggregates that only need counts and sums use :func:`match_weights` instead:
the number of matched rows each registry tax id produces.  Joining contracts
to those weights (one row per tax id) gives exact matched counts and values in
one pass, without multiplying rows.

Aggregates over matched rows use the *match totals* form instead of the rows
themselves (:func:`match_totals`): eligible contracts are first reduced to one
row per supplier and per any contract-side key the aggregate needs (a partial
aggregate, combined map-side), and only those rows are joined to the registry.
Each joined row stands for ``_n`` matched rows worth ``_v``.  A supplier that
wins a third of all contracts is then a handful of rows at the join, not a
third of the contracts in one task, and the join moves aggregated rows instead
of contracts.  Raw matched rows convert with :func:`as_totals` (``_n`` = 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyshare.operators.joins import LOOKUP_BROADCAST_ROWS, broadcast_if_small

MATCHED_COLUMNS = (
    "numeroControlePNCP",
    "sequencialContrato",
    "valorGlobal",
    "dataPublicacaoPncp",
    "dataAtualizacao",
    "buyer_id",
    "buyer_name",
    "supplier_tax_id",
    "supplier_name",
    "state",
    "municipality",
    "activity_code",
    "activity_description",
)


def describe_activities(
    rows: DataFrame,
    activities: DataFrame,
    code_column: str = "activity_code",
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Attach ``activity_description``: one row per lookup row with the exact code, else the code itself.

    Codes are compared as text without padding.  A null description also
    falls back to the code; a blank one stays blank.
    """
    lookup = broadcast_if_small(
        activities.select(F.col("code").alias("_code"), F.col("description").alias("_description")),
        max_lookup_rows,
    )
    joined = rows.join(lookup, F.col(code_column) == F.col("_code"), "left")
    return joined.withColumn(
        "activity_description", F.coalesce(F.col("_description"), F.col(code_column))
    ).drop("_code", "_description")


def described_registry(registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Registry rows ready for matching: supplier fields plus the activity description."""
    suppliers = registry.where(F.col("tax_id").isNotNull()).select(
        F.col("tax_id").alias("_tax_id"),
        F.col("legal_name").alias("supplier_name"),
        "state",
        "municipality",
        "activity_code",
    )
    return describe_activities(suppliers, activities)


def match_rows(eligible: DataFrame, registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Matched rows carrying every eligible column plus the supplier fields."""
    suppliers = described_registry(registry, activities)
    return eligible.join(suppliers, eligible["supplier_tax_id"] == suppliers["_tax_id"]).drop("_tax_id")


def match_contracts(eligible: DataFrame, registry: DataFrame, activities: DataFrame) -> DataFrame:
    """The matched table, in its published column order."""
    return match_rows(eligible, registry, activities).select(*MATCHED_COLUMNS)


def supplier_totals(eligible: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    """Eligible contracts reduced to one row per (supplier, keys): ``_n`` rows and ``_v`` value (null as 0)."""
    keys = keys or {}
    value = F.coalesce(F.col("valorGlobal"), F.lit(0).cast("decimal(18,4)"))
    return eligible.groupBy("supplier_tax_id", *[c.alias(k) for k, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v")
    )


def match_totals(
    eligible: DataFrame,
    registry: DataFrame,
    activities: DataFrame,
    keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Matched contracts in totals form: per (supplier, contract keys, registry row, lookup row), ``_n`` and ``_v``.

    ``registry`` holds registry rows, or registry counts with a ``rows`` column
    (see :func:`supplyshare.operators.registry.registry_counts`); a counted row
    stands for ``rows`` identical registry rows and multiplies the totals.  Of
    the supplier's name, state and municipality, the result has those that
    ``registry`` has.
    """
    totals = supplier_totals(eligible, keys)
    carried = {"legal_name": "supplier_name", "state": "state", "municipality": "municipality"}
    suppliers = describe_activities(
        registry.where(F.col("tax_id").isNotNull()).select(
            F.col("tax_id").alias("_tax_id"),
            *[F.col(c).alias(name) for c, name in carried.items() if c in registry.columns],
            "activity_code",
            _row_count(registry).alias("_rows"),
        ),
        activities,
    )
    joined = totals.join(suppliers, totals["supplier_tax_id"] == suppliers["_tax_id"])
    return joined.withColumns(
        {"_n": F.col("_n") * F.col("_rows"), "_v": F.col("_v") * F.col("_rows")}
    ).drop("_tax_id", "_rows")


def _row_count(registry: DataFrame) -> Column:
    """How many registry rows a row stands for: its ``rows`` count, or 1 for plain rows."""
    return F.col("rows").cast("bigint") if "rows" in registry.columns else F.lit(1).cast("bigint")


def as_totals(matched: DataFrame) -> DataFrame:
    """Matched rows in totals form: each row counts once with its own value (null as 0).

    The publication date text is exposed as ``day_text``, the key the daily
    series groups on.
    """
    return (
        matched.withColumn("_n", F.lit(1).cast("bigint"))
        .withColumn("_v", F.coalesce(F.col("valorGlobal"), F.lit(0).cast("decimal(18,4)")))
        .withColumn("day_text", F.substring("dataPublicacaoPncp", 1, 10))
    )


def match_weights(registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Per registry tax id, ``weight``: how many matched rows one eligible contract produces.

    That is the sum over the id's registry rows of the number of lookup rows
    with the row's activity code, counting 1 when there is none.  ``registry_rows``
    is the id's plain row count.  ``registry`` holds registry rows or registry
    counts (a ``rows`` column).
    """
    code_counts = broadcast_if_small(
        activities.groupBy(F.col("code").alias("_code")).agg(F.count(F.lit(1)).alias("_n"))
    )
    rows = registry.where(F.col("tax_id").isNotNull()).select(
        "tax_id", "activity_code", _row_count(registry).alias("_rows")
    )
    per_row = rows.join(code_counts, F.col("activity_code") == F.col("_code"), "left")
    return per_row.groupBy("tax_id").agg(
        F.sum(F.col("_rows") * F.coalesce(F.col("_n"), F.lit(1))).alias("weight"),
        F.sum("_rows").alias("registry_rows"),
    )


def weigh_contracts(eligible: DataFrame, weights: DataFrame) -> DataFrame:
    """Eligible rows (or supplier totals) with ``weight``, null when the supplier is not in the registry.

    The weights side holds one row per tax id, so this join never multiplies
    rows.
    """
    w = weights.select(F.col("tax_id").alias("_w_tax_id"), "weight")
    return eligible.join(w, eligible["supplier_tax_id"] == w["_w_tax_id"], "left").drop("_w_tax_id")
