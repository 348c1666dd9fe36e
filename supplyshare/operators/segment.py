"""Checks on the segment's contracts: revenue limits, lost supplier ids, outliers, typical words, restated months.

``registry`` is any table with a ``tax_id`` column, such as the active registry or
its counts; rows that repeat an id change nothing here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.dates import TRAILING_DAYS, publication_day
from supplyshare.functions.formats import safe_ratio
from supplyshare.functions.keys import BASE_WIDTH, TAX_ID_WIDTH, only_digits
from supplyshare.operators.contracts import with_supplier_tax_id
from supplyshare.operators.kpis import TOTAL, value_or_zero, weighted_totals

YEARLY_LIMIT = 81_000

# Digits as some keyboards for East Asian scripts write them.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def tax_ids(registry: DataFrame) -> DataFrame:
    """The distinct tax ids of a registry."""
    return registry.where("tax_id is not null").select("tax_id").distinct()


def current_eligible(contracts: DataFrame, *columns: str) -> DataFrame:
    """``supplier_tax_id`` and the given columns of every contract whose latest revision is eligible."""
    rows = with_supplier_tax_id(contracts).groupBy("numeroControlePNCP").agg(
        F.max_by(F.struct("supplier_tax_id", *columns), "dataAtualizacao").alias("row")
    )
    return rows.select("row.*").where("supplier_tax_id is not null")


def limit_breaches(contracts: DataFrame, registry: DataFrame, yearly_limit: float = YEARLY_LIMIT) -> DataFrame:
    """Segment firms whose contracts of one calendar year add up to more than ``yearly_limit``, and the first such day.

    All branches of a firm count together, each contract in its latest revision.
    Contracts without a valid publication day are left out.
    """
    firm = F.substring("supplier_tax_id", 1, BASE_WIDTH).alias("firm_id")
    days = (
        current_eligible(contracts, "valorGlobal", "dataPublicacaoPncp")
        .groupBy(firm, publication_day(strict=False).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(value_or_zero()).alias("value"))
        .where("day is not null")
    )
    firms = tax_ids(registry).select(F.substring("tax_id", 1, BASE_WIDTH).alias("firm_id")).distinct()
    # At most 366 rows share a window.
    so_far = F.sum("value").over(Window.partitionBy("firm_id", "year").orderBy("day"))
    running = days.join(firms, "firm_id", "left_semi").withColumn("year", F.year("day")).withColumn("so_far", so_far)
    return (
        running.groupBy("firm_id", "year")
        .agg(
            F.min(F.when(F.col("so_far") > yearly_limit, F.col("day"))).alias("passed_on"),
            F.sum("n").alias("n_contracts"),
            F.sum("value").cast(TOTAL).alias("total_value"),
        )
        .where("passed_on is not null")
    )


def _neighbours(digits: Column) -> Column:
    """The 14-digit ids that ``digits`` are, or would be with one digit more or less."""
    places = F.sequence(F.lit(0), F.length(digits))
    numerals = F.array(*[F.lit(str(d)) for d in range(10)])
    longer = F.flatten(F.transform(places, lambda k: F.transform(numerals, lambda d: F.concat(F.substring(digits, F.lit(1), k), d, F.substring(digits, k + 1, F.length(digits))))))
    shorter = F.transform(F.slice(places, 2, F.length(digits)), lambda k: F.concat(F.substring(digits, F.lit(1), k - 1), F.substring(digits, k + 1, F.length(digits))))
    size = F.length(digits)
    found = F.when(size == TAX_ID_WIDTH, F.array(digits)).when(size < TAX_ID_WIDTH, longer).otherwise(shorter)
    return F.array_distinct(found)


def recovered_suppliers(contracts: DataFrame, establishments: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered firms that may be behind contracts without a usable supplier id.

    ``establishments`` has the known ``tax_id`` values.  An id of 13 to 15 digits, full-width
    ones included, fits every known id it equals or would equal with one digit
    more or less.  One row for each revision of such a contract;
    ``recovered_tax_id`` is set if exactly one id fits.
    """
    digits = only_digits(F.translate("niFornecedor", FULL_WIDTH_DIGITS, "0123456789")).alias("digits")
    lost = (
        with_supplier_tax_id(contracts)
        .where("supplier_tax_id is null")
        .select("numeroControlePNCP", "dataAtualizacao", "valorGlobal", digits)
        .where(F.length("digits").between(TAX_ID_WIDTH - 1, TAX_ID_WIDTH + 1))
        .groupBy("numeroControlePNCP", "dataAtualizacao")
        .agg(F.first("valorGlobal").alias("valorGlobal"), F.count(F.lit(1)).alias("copies"), F.first("digits").alias("digits"))
    )
    # Few contracts lack a usable id, so their neighbours are listed, not those of all firms.
    near = lost.select("digits").distinct().select("digits", F.explode(_neighbours(F.col("digits"))).alias("tax_id"))
    fits = near.join(tax_ids(establishments), "tax_id").groupBy("digits").agg(F.count(F.lit(1)).alias("fitting_ids"), F.min("tax_id").alias("tax_id"))
    fits = fits.withColumn("tax_id", F.when(F.col("fitting_ids") == 1, F.col("tax_id")))
    fits = fits.join(tax_ids(registry).withColumn("in_segment", F.lit(True)), "tax_id", "left")
    return lost.join(fits, "digits", "left").select(
        "numeroControlePNCP",
        "dataAtualizacao",
        "valorGlobal",
        "copies",
        F.coalesce("fitting_ids", F.lit(0)).alias("fitting_ids"),
        F.col("tax_id").alias("recovered_tax_id"),
        F.coalesce("in_segment", F.lit(False)).alias("in_segment"),
    )


def share_movers(eligible: DataFrame, weights: DataFrame, k: int = 100) -> DataFrame:
    """The contracts without which the segment's share of value would change most, with all their rows.

    ``influence`` is positive if a contract raises the share.
    """
    value = F.col("_v").cast(TOTAL)
    weighted = weighted_totals(eligible, weights, {"numeroControlePNCP": F.col("numeroControlePNCP")})
    each = weighted.groupBy("numeroControlePNCP").agg(
        F.sum(value).cast(TOTAL).alias("eligible_value"), F.coalesce(F.sum(value * F.col("weight")), F.lit(0)).cast(TOTAL).alias("matched_value")
    )
    totals = each.agg(F.sum("eligible_value").cast(TOTAL), F.sum("matched_value").cast(TOTAL)).first()
    total, matched = (F.lit(v or 0).cast(TOTAL) for v in totals)
    without = F.coalesce(safe_ratio(matched - F.col("matched_value"), total - F.col("eligible_value")), F.lit(0.0))
    moved = each.withColumn("share_without", without).withColumn("influence", F.coalesce(safe_ratio(matched, total), F.lit(0.0)) - F.col("share_without"))
    return moved.orderBy(F.desc(F.abs("influence")), "numeroControlePNCP").limit(k)


def contract_terms(contracts: DataFrame, registry: DataFrame) -> DataFrame:
    """Words of contract descriptions, and how common they are in contracts of the segment and in others.

    A word is an unbroken run of letters and combining marks, in lower case.
    Each contract counts once for a word, in its latest revision.
    """
    segment = tax_ids(registry).select(F.col("tax_id").alias("supplier_tax_id"), F.lit(1).alias("segment"))
    rows = current_eligible(contracts, "objetoContrato").join(segment, "supplier_tax_id", "left").select(F.coalesce("segment", F.lit(0)).alias("segment"), "objetoContrato")
    # The whole number of contracts is counted along, as the row without a term.
    terms = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("objetoContrato", F.lit(""))), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    counts = (
        rows.select("segment", F.explode(F.concat(F.array(F.lit("")), terms)).alias("term"))
        .groupBy("term")
        .agg(F.sum("segment").alias("segment_contracts"), F.sum(1 - F.col("segment")).alias("other_contracts"))
    )
    every = counts.where("term = ''").first()
    of_segment, of_others = (every["segment_contracts"], every["other_contracts"]) if every else (0, 0)
    shares = counts.where("term <> ''").select(
        "*", safe_ratio("segment_contracts", F.lit(of_segment)).alias("segment_share"), safe_ratio("other_contracts", F.lit(of_others)).alias("other_share")
    )
    return shares.withColumn("times_as_common", F.when(F.col("other_share") > 0, F.col("segment_share") / F.col("other_share")))


def restated_months(contracts: DataFrame, registry: DataFrame, run_days: Sequence[dt.date], days: int = TRAILING_DAYS) -> DataFrame:
    """Contracts, value and the segment's shares as each run would have published them, and as they are today.

    A run covers the ``days`` before it.  ``_then`` columns take each contract in the
    revision known at the end of the run day, or its first one; ``_now`` columns in
    its latest.  A revision is joined only to the runs in which it counts.
    """
    runs = F.array(*[F.lit(day) for day in run_days])
    versions = with_supplier_tax_id(contracts).groupBy("numeroControlePNCP", "dataAtualizacao").agg(
        F.first(F.struct("supplier_tax_id", "valorGlobal", "dataPublicacaoPncp")).alias("row")
    )
    order = Window.partitionBy("numeroControlePNCP").orderBy("dataAtualizacao")
    known = F.to_date(F.substring("dataAtualizacao", 1, 10))
    versions = versions.select(
        "row.*",
        F.when(F.lag("dataAtualizacao").over(order).isNotNull(), known).alias("since"),
        F.lead(known).over(order).alias("until"),
    ).where("supplier_tax_id is not null")
    day = F.col("day")

    def counts(run: Column) -> Column:
        then = (F.col("since").isNull() | (F.col("since") <= run)) & (F.col("until").isNull() | (F.col("until") > run))
        return run.between(day, F.date_add(day, days)) & (then | F.col("until").isNull())

    rows = versions.withColumn("day", publication_day()).withColumn("run_day", F.explode(F.filter(runs, counts)))
    then = (F.col("since").isNull() | (F.col("since") <= F.col("run_day"))) & (F.col("until").isNull() | (F.col("until") > F.col("run_day")))
    when = {"then": then, "now": F.col("until").isNull()}
    per_supplier = rows.groupBy("run_day", "supplier_tax_id").agg(
        *[F.count(F.when(c, 1)).alias(f"n_{name}") for name, c in when.items()], *[F.sum(F.when(c, value_or_zero())).alias(f"v_{name}") for name, c in when.items()]
    )
    segment = tax_ids(registry).select(F.col("tax_id").alias("supplier_tax_id"), F.lit(True).alias("segment"))
    sums = [F.sum(c).alias(c) for c in ("n_then", "n_now", "v_then", "v_now")]
    sums += [F.sum(F.when(F.col("segment"), F.col(c))).alias(f"segment_{c}") for c in ("n_then", "n_now", "v_then", "v_now")]
    totals = per_supplier.join(segment, "supplier_tax_id", "left").groupBy("run_day").agg(*sums)
    every_run = contracts.sparkSession.createDataFrame([(d,) for d in run_days], "run_day date")
    totals = every_run.join(totals, "run_day", "left").fillna(0)
    both = ("then", "now")
    return totals.select(
        "run_day",
        *[F.col(f"n_{w}").alias(f"contracts_{w}") for w in both],
        *[F.col(f"v_{w}").cast(TOTAL).alias(f"value_{w}") for w in both],
        *[safe_ratio(f"segment_n_{w}", f"n_{w}").alias(f"share_contracts_{w}") for w in both],
        *[safe_ratio(f"segment_v_{w}", f"v_{w}").alias(f"share_value_{w}") for w in both],
    )
