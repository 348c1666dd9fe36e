"""The paged contract feed: from logged HTTP responses to landed contract records.

The feed answers one request per (day, page, page size) with a JSON envelope
``{"data": [record, ...], "paginasRestantes": n}``.  Collectors retry failed
requests and step the page size down when the feed rejects it, so the same
record can arrive in several responses.  A record's position in the day's
result set, ``(pagina - 1) * tamanho_pagina + index``, identifies it across
page sizes; keeping one row per (collector, day, offset) lands every record
exactly once.

All parsing is ``from_json`` with a declared schema in fail-fast mode, so a
malformed successful response fails the run instead of silently losing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyshare.functions.keys import supplier_tax_id
from supplyshare.tables import CONTRACT_SCHEMA

# HTTP statuses of the feed: a page of records, and "no content" (end of day).
OK = 200
NO_CONTENT = 204

# Text of a 400 response that asks for a smaller page size.
PAGE_SIZE_HINT = "tamanhoPagina"

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(CONTRACT_SCHEMA)),
        T.StructField("paginasRestantes", T.LongType()),
    ]
)

KEY = ("collector", "request_day", "record_offset")

COLLECTED_COLUMNS = (
    "collector",
    "request_day",
    "record_offset",
    "numeroControlePNCP",
    "sequencialContrato",
    "tipoPessoa",
    "niFornecedor",
    "valorGlobal",
    "dataPublicacaoPncp",
    "buyer_id",
    "buyer_name",
    "supplier_tax_id",
)


def request_day(c: Column) -> Column:
    return F.to_date(c, "yyyyMMdd")


def _only_page(body: Column) -> Column:
    """The page in a response body; fails unless the body is exactly one JSON value.  A null body has no page."""
    pages = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(PAGE_SCHEMA), {"mode": "FAILFAST"})
    failure = F.raise_error(F.lit("a response body is not one JSON page")).cast(PAGE_SCHEMA)
    # Going through a list of one keeps the body from being parsed for each use.
    return F.transform(F.array(pages), lambda p: F.when(p.isNull() | (F.size(p) == 1), F.get(p, F.lit(0))).otherwise(failure))[0]


def response_records(pages: DataFrame) -> DataFrame:
    """Every record of every successful response, with its collector, day and offset.

    Repeats across responses are kept; :func:`landed_records` removes them.
    """
    ok = pages.where(F.col("http_status") == OK)
    parsed = ok.select(
        "collector",
        request_day(F.col("data_inicial")).alias("request_day"),
        "pagina",
        "tamanho_pagina",
        _only_page(F.col("body")).alias("page"),
    )
    exploded = parsed.select(
        "collector",
        "request_day",
        "pagina",
        "tamanho_pagina",
        # The outer form keeps Spark from parsing each body again for a filter of its own.
        F.posexplode_outer("page.data").alias("position", "record"),
    ).where("position is not null")
    offset = (F.col("pagina").cast("long") - 1) * F.col("tamanho_pagina") + F.col("position")
    return exploded.select("collector", "request_day", offset.alias("record_offset"), "record")


def landed_records(pages: DataFrame) -> DataFrame:
    """One full record per (collector, day, offset), with the derived supplier tax id.

    Overlapping pages hold the same record at the same offset, so any copy
    will do; the de-duplication is a hash aggregate with map-side combining.
    """
    records = response_records(pages).dropDuplicates(list(KEY))
    return records.select(
        *KEY,
        "record.*",
        supplier_tax_id(F.col("record.tipoPessoa"), F.col("record.niFornecedor")).alias("supplier_tax_id"),
    )


def collected_view(landed: DataFrame) -> DataFrame:
    """The analysis columns of landed records."""
    return landed.select(
        *KEY,
        "numeroControlePNCP",
        "sequencialContrato",
        "tipoPessoa",
        "niFornecedor",
        "valorGlobal",
        "dataPublicacaoPncp",
        F.col("orgaoEntidade.cnpj").alias("buyer_id"),
        F.col("orgaoEntidade.razaoSocial").alias("buyer_name"),
        "supplier_tax_id",
    )


def collect_contracts(pages: DataFrame) -> DataFrame:
    return collected_view(landed_records(pages))


def request_audit(pages: DataFrame) -> DataFrame:
    """Per collector and day: requests, failures, page-size changes, records obtained, fetch span."""
    status = F.col("http_status")
    failed = status.isNull() | ~status.isin(OK, NO_CONTENT)
    resized = (status == 400) & F.coalesce(F.col("body").contains(PAGE_SIZE_HINT), F.lit(False))
    requests = pages.groupBy("collector", request_day(F.col("data_inicial")).alias("request_day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(failed, F.lit(1))).alias("failures"),
        F.count(F.when(resized, F.lit(1))).alias("size_changes"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    records = (
        response_records(pages)
        .select(*KEY)
        .distinct()
        .groupBy("collector", "request_day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    joined = requests.join(records, ["collector", "request_day"], "left")
    return joined.select(
        "collector",
        "request_day",
        "requests",
        "failures",
        "size_changes",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "first_fetch",
        "last_fetch",
    )


def day_completeness(pages: DataFrame) -> DataFrame:
    """Records obtained, expected and missing per collector and calendar day, days never requested included.

    The last page of a day tells how many records it has, and an empty first
    page that it has none.  Without either, the number is unknown and the day
    counts as incomplete.
    """
    day = ("collector", "request_day")
    found = F.when(F.col("page.data").isNotNull(), F.size("page.data"))
    first = (F.col("pagina").cast("long") - 1) * F.col("tamanho_pagina")
    ends = (
        F.when((F.col("http_status") == NO_CONTENT) & (F.col("pagina") == 1), F.lit(0))
        .when((found == 0) & (F.col("pagina") == 1), F.lit(0))
        .when((found > 0) & (F.col("page.paginasRestantes") == 0), first + found)
    )
    responses = pages.select(
        "collector",
        request_day(F.col("data_inicial")).alias("request_day"),
        "http_status",
        "pagina",
        "tamanho_pagina",
        F.when(F.col("http_status") == OK, _only_page(F.col("body"))).alias("page"),
    ).select(*day, first.alias("first"), found.alias("found"), ends.cast("long").alias("expected"))
    expected = responses.groupBy(*day).agg(F.max("expected").alias("records_expected"))
    offsets = (
        responses.where("found > 0")
        .select(*day, F.explode(F.sequence("first", F.col("first") + F.col("found") - 1)).alias("record_offset"))
        .distinct()
    )
    counted = (
        offsets.join(expected, list(day))
        .groupBy(*day)
        .agg(
            F.count(F.lit(1)).alias("obtained"),
            F.count(F.when(F.col("record_offset") < F.col("records_expected"), 1)).alias("within"),
        )
    )
    requested = pages.groupBy("collector").agg(F.min("data_inicial").alias("first"), F.max("data_inicial").alias("last"))
    days = requested.select(
        "collector", F.explode(F.sequence(request_day(F.col("first")), request_day(F.col("last")))).alias("request_day")
    )
    missing = F.col("records_expected") - F.coalesce("within", F.lit(0))
    return days.join(expected, list(day), "left").join(counted, list(day), "left").select(
        *day,
        F.coalesce("obtained", F.lit(0)).cast("bigint").alias("records_obtained"),
        "records_expected",
        missing.alias("missing_records"),
        F.coalesce(missing == 0, F.lit(False)).alias("complete"),
    )
