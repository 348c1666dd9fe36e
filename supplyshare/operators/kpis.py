"""KPI aggregations over eligible and matched contracts.

Measures: ``n_contracts`` counts matched rows and ``total_value`` sums
``valorGlobal`` with null read as 0, as ``decimal(28,4)``; money stays decimal
until a share is taken.

Breakdowns take matched contracts in *totals form* (see
:func:`supplyshare.operators.matching.match_totals`): rows carrying ``_n``
matched contracts worth ``_v``, built by reducing contracts per supplier and
per contract-side key before the registry join, or from stored matched rows
with :func:`~supplyshare.operators.matching.as_totals`.  Every aggregate is a
partial (map-side) and a final hash aggregate, so a hot key costs one row per
partition in the shuffle.

Participation (segment versus total) is computed in one pass: per-supplier
contract totals are joined to the per-tax-id match weights (see
:func:`supplyshare.operators.matching.match_weights`), so the segment side is
the weighted sum over the same rows and no cross join or second scan is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.dates import TRAILING_DAYS, publication_day, publication_month, window_bounds
from supplyshare.functions.formats import ratio_or_null, safe_ratio
from supplyshare.functions.keys import compose_tax_id
from supplyshare.operators.contracts import in_window
from supplyshare.operators.matching import supplier_totals, weigh_contracts

VALUE = "valorGlobal"
TOTAL = "decimal(28,4)"

PARTICIPATION_COLUMNS = (
    "segment_contracts",
    "total_contracts",
    "share_contracts",
    "segment_value",
    "total_value",
    "share_value",
)


def value_or_zero(c: str | Column = VALUE) -> Column:
    """A money column with null read as 0."""
    v = F.col(c) if isinstance(c, str) else c
    return F.coalesce(v, F.lit(0).cast("decimal(18,4)"))


def measures() -> list[Column]:
    """Matched row count and summed value (null as 0) of a group of match totals."""
    return [
        F.sum("_n").cast("bigint").alias("n_contracts"),
        F.sum("_v").cast(TOTAL).alias("total_value"),
    ]


def sort_bounded(df: DataFrame, *order: Column) -> DataFrame:
    """Sort a result whose size is bounded by a domain (states, calendar days), not by the data.

    The rows are moved to one partition and sorted there, which skips the
    sampling pass of a distributed sort; the aggregation before it stays
    parallel.  Results that grow with the data use ``orderBy`` instead.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def breakdown(
    totals: DataFrame,
    keys: Sequence[str | Column],
    k: int | None = None,
    tie_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Measures per group, by value descending with ties on the keys (nulls last); top k if given."""
    grouped = totals.groupBy(*keys).agg(*measures())
    names = list(tie_keys) if tie_keys is not None else [k_ if isinstance(k_, str) else None for k_ in keys]
    order = [F.desc("total_value")] + [F.asc_nulls_last(n) for n in names if n]
    ranked = grouped.orderBy(*order)
    return ranked.limit(k) if k is not None else ranked


def by_state(totals: DataFrame) -> DataFrame:
    """Measures per supplier state, by value descending; one row per state, so sorted in one partition."""
    grouped = totals.groupBy("state").agg(*measures())
    return sort_bounded(grouped, F.desc("total_value"), F.asc_nulls_last("state"))


def top_activities(totals: DataFrame, k: int = 50) -> DataFrame:
    return breakdown(totals, ["activity_code", "activity_description"], k)


def top_buyers(totals: DataFrame, k: int = 50) -> DataFrame:
    """Needs ``buyer_id`` and ``buyer_name`` among the contract keys of the totals."""
    return breakdown(totals, ["buyer_id", "buyer_name"], k)


def by_municipality(totals: DataFrame) -> DataFrame:
    return totals.groupBy("state", "municipality").agg(*measures())


def day_text_key() -> dict[str, Column]:
    """Contract-side key of the daily series: the date text as written.

    Totals keep the text and it is parsed after aggregation, so only matched
    rows' dates are read (a malformed one still fails the job).
    """
    return {"day_text": F.substring("dataPublicacaoPncp", 1, 10)}


def daily_series(totals: DataFrame) -> DataFrame:
    """Measures per publication day (first ten characters), ascending; days without matches absent.

    Needs ``day_text`` (see :func:`day_text_key`) among the contract keys.
    """
    grouped = totals.groupBy(publication_day("day_text").alias("day")).agg(*measures())
    return sort_bounded(grouped, F.asc_nulls_last("day"))


def by_supplier(totals: DataFrame) -> DataFrame:
    """Measures and value per contract per supplier, by value descending."""
    return (
        totals.groupBy("supplier_tax_id", "supplier_name")
        .agg(*measures())
        .withColumn("value_per_contract", F.col("total_value").cast("double") / F.col("n_contracts"))
        .orderBy(F.desc("total_value"), F.asc_nulls_last("supplier_tax_id"), F.asc_nulls_last("supplier_name"))
    )


def top_suppliers_per_state(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k suppliers with the largest value in each supplier state.

    The rank filter lets Spark keep only the top k per state in each partition
    before the shuffle by state, so a state holding most suppliers still sends
    at most k rows per partition to its final task.
    """
    per_supplier = totals.groupBy("state", "supplier_tax_id").agg(*measures())
    w = Window.partitionBy("state").orderBy(F.desc("total_value"), F.asc("supplier_tax_id"))
    return (
        per_supplier.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", "rank", "supplier_tax_id", "n_contracts", "total_value")
    )


def participation_measures(weight: str = "weight") -> list[Column]:
    """The participation measures over weighted supplier totals (``_n``, ``_v``, ``weight``).

    A side with no rows has a null value sum; a side with rows whose values
    are all null sums to 0.
    """
    w = F.col(weight)
    return [
        F.coalesce(F.sum(F.col("_n") * w), F.lit(0)).cast("bigint").alias("segment_contracts"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_contracts"),
        F.sum(F.when(w.isNotNull(), F.col("_v") * w)).cast(TOTAL).alias("segment_value"),
        F.sum("_v").cast(TOTAL).alias("total_value"),
    ]


def weighted_totals(eligible: DataFrame, weights: DataFrame, keys: dict[str, Column] | None = None) -> DataFrame:
    """Eligible contracts reduced per (supplier, keys) and joined to the match weights.

    The reduction is a partial aggregate, so a supplier holding a large share
    of contracts reaches the join as one row per key; the weights side holds
    one row per tax id, so the join never multiplies rows.
    """
    return weigh_contracts(supplier_totals(eligible, keys), weights)


def with_shares(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *keys,
        "segment_contracts",
        "total_contracts",
        safe_ratio("segment_contracts", "total_contracts").alias("share_contracts"),
        "segment_value",
        "total_value",
        safe_ratio("segment_value", "total_value").alias("share_value"),
    )


def participation(eligible: DataFrame, weights: DataFrame) -> DataFrame:
    """One row: segment (matched) against total (eligible) contracts and value, with shares."""
    return with_shares(weighted_totals(eligible, weights).agg(*participation_measures()))


def grouped_participation(eligible: DataFrame, weights: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Participation per group of eligible rows; groups with no eligible row are absent."""
    weighted = weighted_totals(eligible, weights, keys)
    grouped = weighted.groupBy(*keys).agg(*participation_measures())
    return with_shares(grouped, list(keys))


def participation_windowed(
    eligible: DataFrame,
    weights: DataFrame,
    as_of: dt.date | str,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Participation over contracts published in the trailing window, with its bounds."""
    start, end = window_bounds(as_of, days)
    in_range = eligible.where(in_window(publication_day("dataPublicacaoPncp"), as_of, days))
    row = participation(in_range, weights)
    return row.select(
        F.lit(start).alias("window_start"), F.lit(end).alias("window_end"), *PARTICIPATION_COLUMNS
    )


def participation_by_month(eligible: DataFrame, weights: DataFrame) -> DataFrame:
    return grouped_participation(eligible, weights, {"month": publication_month("dataPublicacaoPncp")})


def participation_by_state_month(eligible: DataFrame, weights: DataFrame, establishments: DataFrame) -> DataFrame:
    """Participation per supplier state and publication month.

    The state is that of the supplier's establishments of any status, the
    lowest if they differ; suppliers without one are a group of their own.
    """
    tax_id = compose_tax_id("base_id", "branch_no", "check_digits")
    states = establishments.where("state is not null").groupBy(tax_id.alias("_tax_id")).agg(F.min("state").alias("state"))
    weighted = weighted_totals(eligible, weights, {"month": publication_month("dataPublicacaoPncp")})
    placed = weighted.join(states, F.col("supplier_tax_id") == F.col("_tax_id"), "left")
    return with_shares(placed.groupBy("state", "month").agg(*participation_measures()), ["state", "month"])


def cumulative_daily_share(eligible: DataFrame, weights: DataFrame) -> DataFrame:
    """Running totals and shares by publication day.

    Per-day sums come from one weighted pass; the running sum then runs over
    one row per calendar day, a table bounded by the number of days, not by
    the number of contracts.
    """
    daily = grouped_participation(eligible, weights, {"day": publication_day("dataPublicacaoPncp")}).where(
        F.col("day").isNotNull()
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        "day",
        F.sum("segment_contracts").over(w).cast("bigint").alias("cum_segment_contracts"),
        F.sum("total_contracts").over(w).cast("bigint").alias("cum_total_contracts"),
        F.sum(F.coalesce("segment_value", F.lit(0))).over(w).cast(TOTAL).alias("cum_segment_value"),
        F.sum(F.coalesce("total_value", F.lit(0))).over(w).cast(TOTAL).alias("cum_total_value"),
    )
    return cum.select(
        "day",
        "cum_segment_contracts",
        "cum_total_contracts",
        safe_ratio("cum_segment_contracts", "cum_total_contracts").alias("cum_share_contracts"),
        "cum_segment_value",
        "cum_total_value",
        safe_ratio("cum_segment_value", "cum_total_value").alias("cum_share_value"),
    )


def local_supply_share(totals: DataFrame) -> DataFrame:
    """Per buying-unit state: matched value going to suppliers registered in the same state.

    Needs ``buyer_state`` among the contract keys of the totals.
    """
    local = (F.col("state") == F.col("buyer_state")) & F.col("state").isNotNull() & F.col("buyer_state").isNotNull()
    grouped = totals.groupBy("buyer_state").agg(
        F.sum("_n").cast("bigint").alias("segment_contracts"),
        F.coalesce(F.sum(F.when(local, F.col("_n"))), F.lit(0)).cast("bigint").alias("local_contracts"),
        F.sum("_v").cast(TOTAL).alias("segment_value"),
        F.coalesce(F.sum(F.when(local, F.col("_v"))), F.lit(0)).cast(TOTAL).alias("local_value"),
    )
    return grouped.withColumn("local_share", ratio_or_null("local_value", "segment_value"))


def buyer_top_supplier(totals: DataFrame) -> DataFrame:
    """Per buyer id: matched value, distinct suppliers, and the largest supplier with its share.

    Needs ``buyer_id`` among the contract keys.  Two aggregations (buyer and
    supplier, then buyer) replace any window over a buyer's rows, so a buyer
    with most of the contracts is still combined partition by partition.  The
    top supplier is the one with the largest sum, ties to the lowest id.
    """
    pair = totals.groupBy("buyer_id", "supplier_tax_id").agg(F.sum("_v").alias("value"))
    best = F.min(F.struct((-F.col("value")).alias("neg"), F.col("supplier_tax_id").alias("id")))
    per_buyer = pair.groupBy("buyer_id").agg(
        F.sum("value").cast(TOTAL).alias("segment_value"),
        F.count(F.lit(1)).alias("suppliers"),
        best.alias("best"),
    )
    return per_buyer.select(
        "buyer_id",
        "segment_value",
        "suppliers",
        F.col("best.id").alias("top_supplier_tax_id"),
        (-F.col("best.neg")).cast(TOTAL).alias("top_supplier_value"),
        ratio_or_null(-F.col("best.neg"), "segment_value").alias("top_share"),
    )


def supplier_buyer_reach(totals: DataFrame) -> DataFrame:
    """Per supplier: contracts, value, distinct buyers and the first and last publication day.

    Needs ``buyer_id`` and ``day_text`` among the contract keys.  Distinct
    buyers are counted through (supplier, buyer) groups, so a supplier holding
    most of the contracts is still combined partition by partition.
    """
    day = publication_day("day_text")
    return totals.groupBy("supplier_tax_id").agg(
        F.sum("_n").cast("bigint").alias("n_contracts"),
        F.sum("_v").cast(TOTAL).alias("total_value"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def buyer_supplier_concentration(totals: DataFrame) -> DataFrame:
    """Per buyer id: matched value, suppliers and the Herfindahl index of value across suppliers.

    Needs ``buyer_id`` among the contract keys.  The index is the sum of
    squared supplier shares of the buyer's matched value: 1 when one supplier
    takes everything, near 1/n when n suppliers share evenly; null when the
    buyer's matched value is 0.  It is rounded to 10 decimals, below which a
    sum of doubles depends on its order.
    """
    pair = totals.groupBy("buyer_id", "supplier_tax_id").agg(F.sum("_v").alias("value"))
    per_buyer = pair.groupBy("buyer_id").agg(
        F.sum("value").alias("_total"),
        F.count(F.lit(1)).alias("suppliers"),
        F.sum(F.col("value").cast("double") * F.col("value").cast("double")).alias("_squares"),
    )
    total = F.col("_total").cast("double")
    return per_buyer.select(
        "buyer_id",
        F.col("_total").cast(TOTAL).alias("segment_value"),
        "suppliers",
        F.round(F.when(total != 0, F.col("_squares") / (total * total)), 10).alias("hhi"),
    )
