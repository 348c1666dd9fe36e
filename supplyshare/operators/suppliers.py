"""How suppliers relate to each other: shared contact details, and competition for the same buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.keys import BASE_WIDTH, only_digits, pad_key
from supplyshare.operators.components import components
from supplyshare.operators.kpis import TOTAL
from supplyshare.operators.matching import supplier_totals
from supplyshare.sources.storage import stored


def contact_links(establishments: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between firms with the same phone or the same e-mail.

    Phones are compared by their digits, e-mails without case and outer spaces.
    All firms with one phone are linked to the smallest of them, not to each
    other, so a phone that many firms share gives one link for each.
    """
    contacts = F.array(
        F.struct(F.lit("phone").alias("kind"), only_digits("phone").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
    )
    listed = (
        establishments.select(pad_key("base_id", BASE_WIDTH).alias("firm_id"), F.explode(contacts).alias("contact"))
        .select("firm_id", "contact.*")
        .where("value <> ''")
        .distinct()
    )
    first = listed.groupBy("kind", "value").agg(F.min("firm_id").alias("b"), F.count(F.lit(1)).alias("firms")).where("firms > 1")
    return listed.join(first, ["kind", "value"]).select(F.col("firm_id").alias("a"), "b").where("a <> b")


def related_firms(establishments: DataFrame) -> DataFrame:
    """``firm_id`` and ``group_id`` of all firms linked to another one by contact details, over any number of steps."""
    linked = stored(components(contact_links(establishments)), "related-firms")
    roots = linked.select("root").distinct()
    return linked.select(F.col("node").alias("firm_id"), F.col("root").alias("group_id")).unionAll(roots.select("root", "root"))


def related_suppliers(eligible: DataFrame, establishments: DataFrame) -> DataFrame:
    """Firms with contracts whose group has other firms, and how many of their buyers also bought from those.

    Contracts are reduced to one row per firm and buyer before they meet the groups.
    """
    groups = related_firms(establishments)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_firms"))
    sold = (
        supplier_totals(eligible, {"buyer_id": F.col("buyer_id")})
        .groupBy(F.substring("supplier_tax_id", 1, BASE_WIDTH).alias("firm_id"), "buyer_id")
        .agg(F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
        .join(groups, "firm_id")
    )
    common = sold.where("buyer_id is not null").groupBy("group_id", "buyer_id").agg(F.count(F.lit(1)).alias("sellers")).where("sellers > 1")
    firms = (
        sold.join(common, ["group_id", "buyer_id"], "left")
        .groupBy("firm_id", "group_id")
        .agg(F.sum("_n").alias("n_contracts"), F.sum("_v").cast(TOTAL).alias("total_value"), F.count("sellers").alias("common_buyers"))
    )
    return firms.join(sizes, "group_id").select("firm_id", "group_id", "group_firms", "n_contracts", "total_value", "common_buyers")


def direct_competitors(eligible: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` competitors of each registered supplier that share most buyers with it.

    Competitors are suppliers of another firm with an activity and a buyer in
    common; ties go to the greater contract value, then to the smaller id.
    ``registry`` has ``tax_id`` and ``activity_code``; repeated rows change nothing.

    Suppliers of one buyer are never all compared with each other.  A competitor
    with a single buyer in common can only be among the first ``k`` if it is one of the
    greatest for that buyer and activity, so only those are paired
    (:func:`_greatest`).  Two suppliers with more buyers in common also share one
    that is not the most popular buyer of either, so the others are found
    without each supplier's most popular buyer.
    """
    offers = registry.where("tax_id is not null and activity_code is not null").select(F.col("tax_id").alias("supplier"), "activity_code").distinct()
    sold = supplier_totals(eligible, {"buyer_id": F.col("buyer_id")}).withColumnRenamed("supplier_tax_id", "supplier")
    sold = stored(sold.join(offers, "supplier", "left_semi"), "registered-sales")
    popular = sold.where("buyer_id is not null").groupBy("buyer_id").agg(F.count(F.lit(1)).alias("sellers"))
    profiles = stored(
        sold.join(popular, "buyer_id", "left")
        .groupBy("supplier")
        .agg(
            F.sum("_n").alias("contracts"),
            F.sum("_v").cast(TOTAL).alias("value"),
            F.collect_set("buyer_id").alias("buyers"),
            F.max(F.when(F.col("buyer_id").isNotNull(), F.struct("sellers", "buyer_id")))["buyer_id"].alias("most_popular"),
        ),
        "supplier-profiles",
    )
    places = stored(
        profiles.select("supplier", "value", "most_popular", F.explode("buyers").alias("buyer_id"))
        .join(offers, "supplier")
        .select("supplier", _firm("supplier").alias("firm"), "value", "activity_code", "buyer_id", (F.col("buyer_id") != F.col("most_popular")).alias("less_popular")),
        "supplier-places",
    )
    less_popular = places.where("less_popular")
    pairs = _rivals(places, _greatest(places, k)).unionAll(_rivals(less_popular, less_popular)).distinct()

    own = profiles.select("supplier", F.col("buyers").alias("own_buyers"))
    theirs = profiles.select(F.col("supplier").alias("competitor_id"), "buyers", "contracts", "value")
    shared = F.size(F.array_intersect("own_buyers", "buyers")).cast("bigint")
    measured = pairs.join(own, "supplier").join(theirs, "competitor_id").select("supplier", "competitor_id", shared.alias("shared_buyers"), "contracts", "value")
    order = Window.partitionBy("supplier").orderBy(F.desc("shared_buyers"), F.desc("value"), "competitor_id")
    return (
        measured.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select(
            F.col("supplier").alias("supplier_tax_id"),
            "position",
            "competitor_id",
            "shared_buyers",
            F.col("contracts").alias("competitor_contracts"),
            F.col("value").alias("competitor_value"),
            (F.col("value").cast("double") / F.col("contracts")).alias("value_per_contract"),
        )
    )


def _firm(tax_id: str) -> Column:
    return F.substring(tax_id, 1, BASE_WIDTH)


def _rivals(places: DataFrame, others: DataFrame) -> DataFrame:
    """Suppliers and those ``others`` that sell in the same activity to the same buyer, for different firms."""
    others = others.select(F.col("supplier").alias("competitor_id"), F.col("firm").alias("other_firm"), "activity_code", "buyer_id")
    return places.join(others, ["activity_code", "buyer_id"]).where("firm <> other_firm").select("supplier", "competitor_id")


def _greatest(places: DataFrame, k: int) -> DataFrame:
    """The greatest suppliers of each activity and buyer: enough for ``k`` that are not of one's own firm.

    With at most ``k`` suppliers of any firm among the first ``2 * k``, at least ``k`` belong to others.
    """
    order = [F.desc("value"), F.col("supplier")]
    of_firm = F.row_number().over(Window.partitionBy("activity_code", "buyer_id", "firm").orderBy(*order))
    of_all = F.row_number().over(Window.partitionBy("activity_code", "buyer_id").orderBy(*order))
    few = places.withColumn("rank", of_firm).where(F.col("rank") <= k)
    return few.withColumn("rank", of_all).where(F.col("rank") <= 2 * k)
