"""What changes between registry releases and over time, and how it moves the participation figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.dates import compact_day, publication_day
from supplyshare.functions.formats import safe_ratio
from supplyshare.functions.keys import BASE_WIDTH, compose_tax_id, normalize_flag, pad_key
from supplyshare.operators.kpis import TOTAL, day_text_key
from supplyshare.operators.matching import supplier_totals
from supplyshare.operators.registry import ACTIVE_STATUS, OPT_IN_FLAG, REGISTRY_COLUMNS, SEGMENT_FLAG


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Registry rows that one release lists more often than the other, with ``change`` and ``copies``.

    Both inputs are registry counts (a ``rows`` column) with all registry
    columns but the constant flag.  One aggregate over both replaces a full
    join, so repeated rows and nulls need no care.
    """
    columns = [c for c in REGISTRY_COLUMNS if c != "segment_flag"]
    both = later.select(*columns, "rows").unionAll(earlier.select(*columns, (-F.col("rows")).alias("rows")))
    return (
        both.groupBy(*columns)
        .agg(F.sum("rows").alias("_more"))
        .where("_more <> 0")
        .select(
            *columns,
            F.lit(SEGMENT_FLAG).alias("segment_flag"),
            F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"),
            F.abs("_more").cast("bigint").alias("copies"),
        )
    )


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, and how many ``more`` the second has (negative: fewer).

    Columns of type double are left out: they follow from the others, and their last digits may vary.
    """
    columns = [c for c, kind in after.dtypes if kind != "double"]
    one = F.lit(1).cast("bigint")
    both = after.select(*columns, one.alias("more")).unionAll(before.select(*columns, -one))
    return both.groupBy(*columns).agg(F.sum("more").alias("more")).where("more <> 0")


def release_impact(eligible: DataFrame, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Suppliers whose number of matched contracts differs between two releases.

    ``earlier`` and ``later`` hold match weights (matched rows per contract of a
    tax id).  Only tax ids whose weight changes are joined to the contracts,
    which are read once and reduced per supplier first.
    """
    none = F.lit(0).cast("bigint")
    weights = earlier.select("tax_id", F.col("weight").alias("_before"), none.alias("_after")).unionAll(
        later.select("tax_id", none, "weight")
    )
    changed = weights.groupBy("tax_id").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    changed = changed.where("_before <> _after")
    joined = supplier_totals(eligible).join(changed, F.col("supplier_tax_id") == F.col("tax_id"))
    return joined.select(
        "supplier_tax_id",
        F.when(F.col("_before") == 0, "entered").when(F.col("_after") == 0, "left").otherwise("recounted").alias("change"),
        (F.col("_n") * F.col("_before")).cast("bigint").alias("earlier_contracts"),
        (F.col("_n") * F.col("_after")).cast("bigint").alias("later_contracts"),
        (F.col("_v") * F.col("_before")).cast(TOTAL).alias("earlier_value"),
        (F.col("_v") * F.col("_after")).cast(TOTAL).alias("later_value"),
    )


def regime_periods(tax_regime: DataFrame, companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Periods in which each active establishment's firm was a micro-entrepreneur, and whether it is one ``now``.

    One row per tax id and distinct period (``since``, ``until``).  A period
    without a valid start is kept only for firms that are opted in now.
    """
    periods = (
        tax_regime.groupBy(pad_key("base_id", BASE_WIDTH).alias("base_key"), "mei_start", "mei_end")
        .agg(F.max(F.coalesce(normalize_flag("mei_flag") == OPT_IN_FLAG, F.lit(False))).alias("now"))
        .select("base_key", compact_day("mei_start").alias("since"), compact_day("mei_end").alias("until"), "now")
        .where("now or since is not null")
    )
    firms = companies.select(pad_key("base_id", BASE_WIDTH).alias("base_key")).distinct()
    branches = (
        establishments.where(F.trim("status").isin(*ACTIVE_STATUS))
        .select(
            pad_key("base_id", BASE_WIDTH).alias("base_key"),
            compose_tax_id("base_id", "branch_no", "check_digits").alias("tax_id"),
        )
        .distinct()
    )
    return branches.join(firms, "base_key").join(periods, "base_key").drop("base_key")


def participation_at_publication(eligible: DataFrame, periods: DataFrame) -> DataFrame:
    """Eligible contracts by whether the supplier is a micro-entrepreneur now, and was one on publication.

    Contracts are reduced per supplier and day before they meet the periods of
    :func:`regime_periods`; one period that covers the day is enough.
    """
    sold = supplier_totals(eligible, day_text_key()).withColumn("_day", publication_day("day_text"))
    then = (F.col("since") <= F.col("_day")) & (F.col("until").isNull() | (F.col("until") > F.col("_day")))
    judged = (
        sold.join(periods, F.col("supplier_tax_id") == F.col("tax_id"), "left")
        .groupBy("supplier_tax_id", "day_text")
        .agg(
            F.first("_n").alias("_n"),
            F.first("_v").alias("_v"),
            F.coalesce(F.max("now"), F.lit(False)).alias("segment_now"),
            F.coalesce(F.max(then), F.lit(False)).alias("segment_then"),
        )
    )
    grouped = judged.groupBy("segment_now", "segment_then").agg(
        F.sum("_n").cast("bigint").alias("n_contracts"), F.sum("_v").cast(TOTAL).alias("total_value")
    )
    # At most four rows are left.
    whole = Window.partitionBy()
    return grouped.withColumns(
        {
            "share_contracts": safe_ratio("n_contracts", F.sum("n_contracts").over(whole)),
            "share_value": safe_ratio("total_value", F.sum("total_value").over(whole)),
        }
    )
