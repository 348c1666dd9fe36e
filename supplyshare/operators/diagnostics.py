"""Data-quality and coverage checks around matching.

These answer why a share looks the way it does: which ids repeat, which codes
lack a description, which suppliers are in the registry, which ids carry valid
check digits.  They use counts per key rather than the matched rows
themselves wherever the count can be derived, so none multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.formats import ratio_or_null, safe_ratio
from supplyshare.functions.keys import BASE_WIDTH, pad_key
from supplyshare.functions.keys import tax_id_check_digits_valid
from supplyshare.operators.kpis import TOTAL
from supplyshare.operators.matching import describe_activities, match_weights, supplier_totals
from supplyshare.operators.registry import row_count


def supplier_counts(eligible: DataFrame) -> DataFrame:
    """Eligible contract count and value (null as 0) per supplier tax id."""
    return supplier_totals(eligible).select(
        "supplier_tax_id",
        F.col("_n").cast("bigint").alias("n_contracts"),
        F.col("_v").cast(TOTAL).alias("total_value"),
    )


def eligible_by_supplier(eligible: DataFrame, registry: DataFrame) -> DataFrame:
    """Per eligible supplier: count, value and whether the id is in the registry.

    The registry side is reduced to distinct ids first, so repeated registry
    rows never multiply anything here.
    """
    ids = registry.where(F.col("tax_id").isNotNull()).select(F.col("tax_id").alias("_id")).distinct()
    per_supplier = supplier_counts(eligible)
    joined = per_supplier.join(ids, per_supplier["supplier_tax_id"] == ids["_id"], "left")
    return joined.select(
        "supplier_tax_id", "n_contracts", "total_value", F.col("_id").isNotNull().alias("in_registry")
    )


def check_digits(eligible: DataFrame) -> DataFrame:
    """Distinct eligible supplier ids with their contract count and check-digit validity."""
    return (
        eligible.groupBy("supplier_tax_id")
        .agg(F.count(F.lit(1)).alias("n_contracts"))
        .withColumn("valid", tax_id_check_digits_valid("supplier_tax_id"))
    )


def match_multiplicity(eligible: DataFrame, registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Suppliers whose matched rows outnumber their eligible rows.

    Each eligible contract of a supplier produces ``weight`` matched rows, so
    matched_rows = eligible_rows * weight, and it exceeds eligible_rows exactly
    when the weight is above 1.
    """
    weights = match_weights(registry, activities)
    counts = eligible.groupBy("supplier_tax_id").agg(F.count(F.lit(1)).alias("eligible_rows"))
    joined = counts.join(weights, counts["supplier_tax_id"] == weights["tax_id"])
    return joined.select(
        "supplier_tax_id",
        "eligible_rows",
        F.col("registry_rows").cast("bigint").alias("registry_rows"),
        (F.col("eligible_rows") * F.col("weight")).cast("bigint").alias("matched_rows"),
    ).where(F.col("matched_rows") > F.col("eligible_rows"))


def lookup_fallback_codes(eligible: DataFrame, registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Registry activity codes with no lookup row, with registry and matched row counts.

    A registry row whose code has no lookup row yields exactly one matched row
    per eligible contract of its tax id, so matched rows per code are the
    eligible counts of its rows' ids.
    """
    codes = activities.select(F.col("code").alias("activity_code")).distinct()
    rows = (
        registry.where(F.col("activity_code").isNotNull())
        .select("tax_id", "activity_code", row_count(registry).alias("_rows"))
        .join(codes, "activity_code", "left_anti")
    )
    counts = eligible.groupBy("supplier_tax_id").agg(F.count(F.lit(1)).alias("n"))
    joined = rows.join(counts, rows["tax_id"] == counts["supplier_tax_id"], "left")
    return joined.groupBy("activity_code").agg(
        F.sum("_rows").cast("bigint").alias("registry_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("_rows")), F.lit(0)).cast("bigint").alias("matched_rows"),
    )


def registry_by_activity(registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Registry rows per activity code and description (falling back to the code)."""
    described = describe_activities(registry.select("activity_code", row_count(registry).alias("_rows")), activities)
    return described.groupBy("activity_code", "activity_description").agg(
        F.sum("_rows").cast("bigint").alias("n_rows")
    )


def registry_penetration(registry: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per registry state: rows, distinct tax ids, and how many of those won a contract.

    A registry id appears among matched suppliers exactly when some eligible
    contract carries it, so winners come from the distinct eligible supplier
    ids; no matched rows are built.
    """
    winners = eligible.select(F.col("supplier_tax_id").alias("_won")).distinct()
    rows = registry.select("state", "tax_id", row_count(registry).alias("_rows"))
    flagged = rows.join(winners, rows["tax_id"] == winners["_won"], "left")
    per_state = flagged.groupBy("state").agg(
        F.sum("_rows").cast("bigint").alias("registry_rows"),
        F.count_distinct("tax_id").alias("tax_ids"),
        F.count_distinct("_won").alias("winners"),
    )
    return per_state.withColumn("winner_share", ratio_or_null("winners", "tax_ids"))


def new_suppliers_by_month(eligible: DataFrame, registry: DataFrame) -> DataFrame:
    """Per publication month: suppliers winning their first matched contract, and all matched suppliers.

    Only distinct (supplier, month) pairs of matched suppliers are needed, so
    the registry contributes its distinct ids and contracts are reduced to
    pairs before any join.
    """
    ids = registry.where(F.col("tax_id").isNotNull()).select(F.col("tax_id").alias("supplier_tax_id")).distinct()
    pairs = (
        eligible.where(F.col("dataPublicacaoPncp").isNotNull())
        .select("supplier_tax_id", F.substring("dataPublicacaoPncp", 1, 7).alias("month"))
        .distinct()
        .join(ids, "supplier_tax_id", "left_semi")
    )
    firsts = pairs.groupBy("supplier_tax_id").agg(F.min("month").alias("month"))
    new = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_suppliers"))
    active = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("matched_suppliers"))
    return new.join(active, "month")


def approx_value_quantiles(matched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per supplier state: exact count of non-null values, approximate median and 90th percentile.

    One ``percentile_approx`` sketch per state answers both quantiles; it is
    mergeable, so a state with most of the rows is still combined partition by
    partition.  With
    accuracy 10,000 the rank error is at most n / 10,000, well inside 1% of n.
    """
    values = matched.where(F.col("valorGlobal").isNotNull()).select(
        "state", F.col("valorGlobal").cast("double").alias("v")
    )
    per_state = values.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_state.select("state", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_suppliers(eligible: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per buyer id: exact eligible count and a sketch estimate of distinct suppliers.

    The HLL sketch keeps small sets as exact coupon lists, so buyers with few
    suppliers get (nearly always) exact counts, and switches to 2^lg_config_k
    registers for large ones: at 14 the relative error is about 0.8%, so 5% is
    more than six standard errors.  Sketches are merged across partitions, so
    no buyer's ids are ever collected in one place.
    """
    return eligible.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("eligible_contracts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("supplier_tax_id", lg_config_k)).alias("suppliers_estimate"),
    )


def participation_by_size(eligible: DataFrame, companies: DataFrame) -> DataFrame:
    """Eligible contracts and value per company size class of the supplier, with shares of the total.

    A supplier's class is the smallest ``size_code`` among the company rows of
    its 8-digit base id (so repeated or conflicting rows cannot double count),
    ``'unknown'`` when the base id has no company row with a size.  Contracts
    are reduced per supplier first and companies per base id, so the join sees
    one row per key on both sides; the shares run over one row per class.
    """
    per_supplier = supplier_totals(eligible).withColumn("base_id8", F.substring("supplier_tax_id", 1, 8))
    sizes = (
        companies.select(pad_key("base_id", BASE_WIDTH).alias("base_id8"), "size_code")
        .where(F.col("size_code").isNotNull())
        .groupBy("base_id8")
        .agg(F.min("size_code").alias("size_code"))
    )
    joined = per_supplier.join(sizes, "base_id8", "left")
    per_size = joined.groupBy(F.coalesce("size_code", F.lit("unknown")).alias("size_code")).agg(
        F.sum("_n").cast("bigint").alias("n_contracts"),
        F.sum("_v").cast(TOTAL).alias("total_value"),
    )
    everything = Window.partitionBy()
    return per_size.select(
        "size_code",
        "n_contracts",
        "total_value",
        safe_ratio("n_contracts", F.sum("n_contracts").over(everything)).alias("share_contracts"),
        safe_ratio("total_value", F.sum("total_value").over(everything)).alias("share_value"),
    )


def stage_count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

