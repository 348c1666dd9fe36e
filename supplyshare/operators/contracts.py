"""Contract records: supplier ids, the eligible set, windows, versions and audits.

Eligible contracts are those whose supplier is a company with a 14-digit id;
they are the denominator of every participation share.  Individuals, foreign
suppliers and malformed ids are left out of both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyshare.functions.dates import TRAILING_DAYS, publication_day, window_bounds
from supplyshare.functions.keys import COMPANY_KIND, TAX_ID_WIDTH, only_digits, supplier_tax_id

# Columns of the eligible table, in order.
ELIGIBLE_COLUMNS = (
    "numeroControlePNCP",
    "sequencialContrato",
    "tipoPessoa",
    "niFornecedor",
    "valorGlobal",
    "dataPublicacaoPncp",
    "dataAtualizacao",
    "buyer_id",
    "buyer_name",
    "supplier_tax_id",
)


def with_supplier_tax_id(contracts: DataFrame) -> DataFrame:
    """Add ``supplier_tax_id``: the 14 company digits of the supplier, or null."""
    return contracts.withColumn("supplier_tax_id", supplier_tax_id("tipoPessoa", "niFornecedor"))


def eligible_rows(contracts: DataFrame) -> DataFrame:
    """Contracts with a company supplier id, with buyer fields lifted out of their structs.

    Besides the eligible table's columns this carries ``buyer_state`` and
    ``sphere`` for breakdowns; unused columns are pruned from the scan.
    """
    return (
        with_supplier_tax_id(contracts)
        .where(F.col("supplier_tax_id").isNotNull())
        .select(
            *ELIGIBLE_COLUMNS[:7],
            F.col("orgaoEntidade.cnpj").alias("buyer_id"),
            F.col("orgaoEntidade.razaoSocial").alias("buyer_name"),
            "supplier_tax_id",
            F.col("unidadeOrgao.ufSigla").alias("buyer_state"),
            F.col("orgaoEntidade.esferaId").alias("sphere"),
        )
    )


def eligible_contracts(contracts: DataFrame) -> DataFrame:
    """The eligible table: one row per contract with a company supplier id, repeats kept."""
    return eligible_rows(contracts).select(*ELIGIBLE_COLUMNS)


def in_window(day: Column, as_of: dt.date | str, days: int = TRAILING_DAYS) -> Column:
    """True when ``day`` lies in the inclusive trailing window ending on ``as_of``."""
    start, end = window_bounds(as_of, days)
    return day.between(F.lit(start), F.lit(end))


def trailing_window(contracts: DataFrame, as_of: dt.date | str, days: int = TRAILING_DAYS) -> DataFrame:
    """Contracts published from ``as_of - days`` to ``as_of``, both included; null days left out."""
    return (
        contracts.select(
            "numeroControlePNCP",
            "sequencialContrato",
            "dataAtualizacao",
            publication_day("dataPublicacaoPncp").alias("publication_day"),
        )
        .where(in_window(F.col("publication_day"), as_of, days))
    )


def supplier_id_reasons(contracts: DataFrame) -> DataFrame:
    """Count contracts by the first reason their supplier id is or is not a company tax id."""
    kind = F.col("tipoPessoa")
    reason = (
        F.when(kind.isNull(), F.lit("null_kind"))
        .when(F.upper(kind) != COMPANY_KIND, F.lit("not_company"))
        .when(F.col("niFornecedor").isNull(), F.lit("no_id"))
        .when(F.length(only_digits("niFornecedor")) != TAX_ID_WIDTH, F.lit("wrong_length"))
        .otherwise(F.lit("ok"))
    )
    return contracts.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def latest_versions(contracts: DataFrame) -> DataFrame:
    """One row per control number from its latest revision, with version and copy counts.

    ``dataAtualizacao`` is compared as text, which orders its fixed-width
    timestamps by time.  Rows equal in both columns are copies of one record.
    One partial aggregate per partition keeps only the best row per key before
    the shuffle, so a heavily revised contract costs no more than any other.
    """
    row = F.struct("sequencialContrato", "dataAtualizacao", "valorGlobal", "dataPublicacaoPncp")
    per_version = contracts.groupBy("numeroControlePNCP", "dataAtualizacao").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(row).alias("row"),
    )
    return per_version.groupBy("numeroControlePNCP").agg(
        F.max_by("row", "dataAtualizacao").alias("row"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
    ).select(
        "numeroControlePNCP",
        "row.sequencialContrato",
        "row.dataAtualizacao",
        "row.valorGlobal",
        "row.dataPublicacaoPncp",
        "versions",
        "copies",
    )


def exact_duplicates(contracts: DataFrame) -> DataFrame:
    """(control number, update time) pairs landed more than once, with their copy count."""
    return (
        contracts.groupBy("numeroControlePNCP", "dataAtualizacao")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Written shapes of a publication timestamp, tested in this order.
_SECONDS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MILLIS = _SECONDS + r"\.[0-9]{1,6}"
PUBLICATION_SHAPES = (
    ("seconds", f"^{_SECONDS}\\z"),
    ("millis", f"^{_MILLIS}\\z"),
    ("offset", f"^(?:{_MILLIS}|{_SECONDS})[+-][0-9]{{2}}:[0-9]{{2}}\\z"),
    ("space", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
)


def publication_shape(c: Column) -> Column:
    expr = F.when(c.isNull(), F.lit("null"))
    for name, pattern in PUBLICATION_SHAPES:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def publication_formats(contracts: DataFrame) -> DataFrame:
    """Rows per written shape of the publication time, with the day range of each shape."""
    c = F.col("dataPublicacaoPncp")
    day = publication_day(c, strict=False)
    return contracts.groupBy(publication_shape(c).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def buyer_name_variants(contracts: DataFrame) -> DataFrame:
    """Buyer ids written under more than one exact name, names sorted by code point.

    Distinct (id, name) pairs are formed first, so the per-id set holds only
    spellings, however many contracts a buyer has.
    """
    pairs = contracts.select(
        F.col("orgaoEntidade.cnpj").alias("buyer_id"),
        F.col("orgaoEntidade.razaoSocial").alias("name"),
    ).where(F.col("buyer_id").isNotNull() & F.col("name").isNotNull()).distinct()
    return (
        pairs.groupBy("buyer_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )
