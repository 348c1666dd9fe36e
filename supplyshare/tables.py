"""Input tables: names, declared schemas and a loader that names what is missing.

Inputs are stored as Parquet, one dataset per table, under a base folder
(``<base>/<name>.parquet``).  Reads declare only the columns a job uses, so the
scan's ``ReadSchema`` holds just those columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

COMPANY_COLUMNS = (
    "base_id",
    "legal_name",
    "legal_nature",
    "owner_qualification",
    "share_capital",
    "size_code",
    "federal_entity",
)

ESTABLISHMENT_COLUMNS = (
    "base_id",
    "branch_no",
    "check_digits",
    "status",
    "trade_name",
    "head_office_flag",
    "status_date",
    "status_reason",
    "city_abroad",
    "country_code",
    "start_date",
    "activity_code",
    "secondary_codes",
    "street_type",
    "street",
    "street_no",
    "complement",
    "district",
    "zip_code",
    "state",
    "municipality",
    "phone",
    "email",
)

TAX_REGIME_COLUMNS = (
    "base_id",
    "simples_flag",
    "simples_start",
    "simples_end",
    "mei_flag",
    "mei_start",
    "mei_end",
)

ACTIVITY_COLUMNS = ("code", "description")


def text_schema(columns: Iterable[str]) -> T.StructType:
    """All-text schema, the form of every registry extract."""
    return T.StructType([T.StructField(c, _S, True) for c in columns])


MONEY = T.DecimalType(18, 4)

BUYER_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", _S),
        T.StructField("razaoSocial", _S),
        T.StructField("poderId", _S),
        T.StructField("esferaId", _S),
    ]
)

UNIT_SCHEMA = T.StructType(
    [
        T.StructField("ufSigla", _S),
        T.StructField("municipioNome", _S),
        T.StructField("codigoUnidade", _S),
        T.StructField("nomeUnidade", _S),
    ]
)

# Declared schema of a landed contract record.
CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("numeroControlePNCP", _S),
        T.StructField("anoContrato", T.IntegerType()),
        T.StructField("sequencialContrato", T.LongType()),
        T.StructField("tipoPessoa", _S),
        T.StructField("niFornecedor", _S),
        T.StructField("nomeRazaoSocialFornecedor", _S),
        T.StructField("valorInicial", MONEY),
        T.StructField("valorGlobal", MONEY),
        T.StructField("dataAssinatura", _S),
        T.StructField("dataVigenciaInicio", _S),
        T.StructField("dataVigenciaFim", _S),
        T.StructField("dataPublicacaoPncp", _S),
        T.StructField("dataAtualizacao", _S),
        T.StructField("objetoContrato", _S),
        T.StructField("orgaoEntidade", BUYER_SCHEMA),
        T.StructField("unidadeOrgao", UNIT_SCHEMA),
    ]
)

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("collector", _S),
        T.StructField("data_inicial", _S),
        T.StructField("data_final", _S),
        T.StructField("pagina", T.IntegerType()),
        T.StructField("tamanho_pagina", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", _S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", _S),
        T.StructField("member", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "companies": text_schema(COMPANY_COLUMNS),
    "establishments": text_schema(ESTABLISHMENT_COLUMNS),
    "tax_regime": text_schema(TAX_REGIME_COLUMNS),
    # The next release of the registry, to be compared with the current one.
    "companies_later": text_schema(COMPANY_COLUMNS),
    "establishments_later": text_schema(ESTABLISHMENT_COLUMNS),
    "tax_regime_later": text_schema(TAX_REGIME_COLUMNS),
    "activities": text_schema(ACTIVITY_COLUMNS),
    "contracts": CONTRACT_SCHEMA,
    "feed_pages": FEED_PAGE_SCHEMA,
    "extract_lines": EXTRACT_LINE_SCHEMA,
}


class MissingTableError(FileNotFoundError):
    """Raised when input tables a job needs are absent; names every one."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table path exists: a local check, or a reader probe on remote storage.

    Creating a Parquet reader lists the path (metadata only, no data is read)
    and fails when it does not exist.
    """
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    try:
        spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return True


def require_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Fail naming every required table that is missing under ``base_dir``."""
    missing = [n for n in names if not _exists(spark, table_path(base_dir, n))]
    if missing:
        raise MissingTableError(f"missing input tables under {base_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (Parquet, columns pruned by the plan)."""
    require_tables(spark, base_dir, [name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Inputs:
    """Lazy access to the input tables under one folder.

    ``Inputs(spark, base).contracts`` is a DataFrame over
    ``<base>/contracts.parquet``; nothing is read until an action runs.
    ``tables`` are used instead of the stored ones of the same names.
    """

    def __init__(self, spark: SparkSession, base_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def require(self, *names: str) -> Inputs:
        require_tables(self.spark, self.base_dir, [n for n in names if n not in self._tables])
        return self

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; one reader per table, so its files are listed once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    @property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @property
    def establishments(self) -> DataFrame:
        return self.table("establishments")

    @property
    def tax_regime(self) -> DataFrame:
        return self.table("tax_regime")

    @property
    def activities(self) -> DataFrame:
        return self.table("activities")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")
