"""The active micro-entrepreneur registry and checks on its inputs.

The registry is built from three registry extracts joined on the firm base id
(zero-padded to 8):

* tax_regime rows whose opt-in flag, trimmed and upper-cased, is 'S';
* companies, for the legal name;
* establishments (one row per branch) whose trimmed status is active.

Nothing is deduplicated: repeated rows or ids multiply registry rows, and the
same holds downstream, where a tax id listed twice doubles its matches.

All three inputs are keyed by the same padded base id, so Spark shuffles each
input once on that key and the second join reuses the first join's
partitioning.  The status and flag filters run before the shuffle, and the
establishments stay on the streamed side of both joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyshare.functions.keys import BASE_WIDTH, compose_tax_id, normalize_flag, pad_key

# Status value of an active establishment, compared after trimming spaces.
# The extract layout is published by the registry; check it when the layout
# changes.
ACTIVE_STATUS = ("1",)

# Opt-in flag value of the micro-entrepreneur regime, after trim and upper-case.
OPT_IN_FLAG = "S"

# Value of the constant flag column the registry carries.
SEGMENT_FLAG = "S"

REGISTRY_COLUMNS = (
    "tax_id",
    "legal_name",
    "state",
    "municipality",
    "activity_code",
    "status",
    "segment_flag",
)


def opted_in_firms(tax_regime: DataFrame, opt_in: str = OPT_IN_FLAG) -> DataFrame:
    """Padded base ids of tax-regime rows that opted in (one row per input row)."""
    return tax_regime.where(normalize_flag("mei_flag") == opt_in).select(
        pad_key("base_id", BASE_WIDTH).alias("base_key")
    )


def registry_triples(
    tax_regime: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    active_status: Sequence[str] | None = ACTIVE_STATUS,
    opt_in: str = OPT_IN_FLAG,
) -> DataFrame:
    """Joined (tax_regime, companies, establishments) rows; no status filter when ``active_status`` is None."""
    firms = opted_in_firms(tax_regime, opt_in)
    names = companies.select(
        pad_key("base_id", BASE_WIDTH).alias("base_key"),
        F.col("base_id").alias("company_base_id"),
        "legal_name",
    )
    branches = establishments
    if active_status is not None:
        branches = branches.where(F.trim("status").isin(*active_status))
    branches = branches.select(
        pad_key("base_id", BASE_WIDTH).alias("base_key"),
        "branch_no",
        "check_digits",
        "status",
        "activity_code",
        "state",
        "municipality",
    )
    # Establishments are the largest input and a base id may hold many of them:
    # keep them on the streamed (left) side of both joins, so a sort-merge join
    # buffers only the few opt-in and company rows of a key, never its branches.
    return branches.join(firms, "base_key").join(names, "base_key")


def build_registry(
    tax_regime: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    active_status: Sequence[str] = ACTIVE_STATUS,
    opt_in: str = OPT_IN_FLAG,
) -> DataFrame:
    """One row per joined triple with its composed 14-digit tax id."""
    triples = registry_triples(tax_regime, companies, establishments, active_status, opt_in)
    return triples.select(
        compose_tax_id("company_base_id", "branch_no", "check_digits").alias("tax_id"),
        "legal_name",
        "state",
        "municipality",
        "activity_code",
        "status",
        F.lit(SEGMENT_FLAG).alias("segment_flag"),
    )


def registry_counts(
    tax_regime: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    branch_columns: Sequence[str],
    name_columns: Sequence[str] = (),
    active_status: Sequence[str] | None = ACTIVE_STATUS,
    opt_in: str = OPT_IN_FLAG,
) -> DataFrame:
    """Registry rows counted per base id and the given columns, without building the rows.

    A registry row is one (opt-in row, company row, establishment row) triple
    on a padded base id, so the rows sharing a base id, establishment columns
    and company columns number opt-in rows x company rows x establishment rows.
    Each input is aggregated per key first (combined map-side), so a base id
    with a huge number of rows reaches the joins as one row per distinct
    combination, and repeated rows never multiply anything until the final
    product.  ``rows`` holds the count; ``tax_id`` is added when the branch and
    check-digit columns are among ``branch_columns``.
    """
    firms = opted_in_firms(tax_regime, opt_in).groupBy("base_key").agg(F.count(F.lit(1)).alias("_f"))
    names = (
        companies.select(pad_key("base_id", BASE_WIDTH).alias("base_key"), *name_columns)
        .groupBy("base_key", *name_columns)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    branches = establishments
    if active_status is not None:
        branches = branches.where(F.trim("status").isin(*active_status))
    branches = (
        branches.select(pad_key("base_id", BASE_WIDTH).alias("base_key"), *branch_columns)
        .groupBy("base_key", *branch_columns)
        .agg(F.count(F.lit(1)).alias("_e"))
    )
    joined = branches.join(firms, "base_key").join(names, "base_key")
    extra = []
    if "branch_no" in branch_columns and "check_digits" in branch_columns:
        extra.append(compose_tax_id("base_key", "branch_no", "check_digits").alias("tax_id"))
    return joined.select(
        "base_key",
        *branch_columns,
        *name_columns,
        *extra,
        (F.col("_f") * F.col("_c") * F.col("_e")).alias("rows"),
    )


def establishment_tax_ids(establishments: DataFrame) -> DataFrame:
    """Every establishment row with its parts and composed tax id (repeats kept)."""
    return establishments.select(
        "base_id",
        "branch_no",
        "check_digits",
        compose_tax_id("base_id", "branch_no", "check_digits").alias("tax_id"),
    )


def row_count(registry: DataFrame) -> Column:
    """How many registry rows a row stands for: its ``rows`` count (registry counts), or 1."""
    return F.col("rows").cast("bigint") if "rows" in registry.columns else F.lit(1).cast("bigint")


def registry_top_states(registry: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most registry rows; ties by state, null last.

    ``registry`` holds registry rows or counts per state (:func:`registry_counts`).
    """
    return (
        registry.groupBy("state")
        .agg(F.sum(row_count(registry)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc_nulls_last("state"))
        .limit(k)
    )


def registry_preview(registry: DataFrame, n: int = 5) -> DataFrame:
    """The first n registry rows in full column order (a stable sample)."""
    return registry.orderBy(*[F.asc_nulls_last(c) for c in REGISTRY_COLUMNS[:-1]]).limit(n)


def duplicate_tax_ids(registry: DataFrame) -> DataFrame:
    """Tax ids on more than one registry row, with their copy count (from rows or counts)."""
    return (
        registry.where(F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(F.sum(row_count(registry)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def status_values(
    tax_regime: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    active_status: Sequence[str] = ACTIVE_STATUS,
    opt_in: str = OPT_IN_FLAG,
) -> DataFrame:
    """Raw status values among opted-in triples, with how many each has and whether it is kept.

    The triples are counted per base id and status rather than built.
    """
    counts = registry_counts(tax_regime, companies, establishments, ("status",), (), None, opt_in)
    return counts.groupBy("status").agg(
        F.sum("rows").alias("rows"),
    ).select(
        "status",
        "rows",
        F.coalesce(F.trim("status").isin(*active_status), F.lit(False)).alias("kept"),
    )


def orphan_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Padded establishment base ids with no company row, and how many rows carry each.

    Both sides are reduced to one row per base id before the anti-join.
    """
    company_keys = companies.select(pad_key("base_id", BASE_WIDTH).alias("base_id8")).distinct()
    per_key = (
        establishments.select(pad_key("base_id", BASE_WIDTH).alias("base_id8"))
        .groupBy("base_id8")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_key.join(company_keys, "base_id8", "left_anti")


def flag_conflicts(tax_regime: DataFrame) -> DataFrame:
    """Firms whose tax-regime rows disagree on the normalised opt-in flag."""
    flag = F.coalesce(normalize_flag("mei_flag"), F.lit("NULL"))
    return (
        tax_regime.select(pad_key("base_id", BASE_WIDTH).alias("base_id8"), flag.alias("flag"))
        .groupBy("base_id8")
        .agg(F.array_sort(F.collect_set("flag")).alias("flags"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("flags") > 1)
    )
