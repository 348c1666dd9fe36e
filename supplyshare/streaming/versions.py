"""Current contracts by control number, from a ledger of their revisions.

The ledger has one entry per (control number, revision time) with the number of
copies.  A revision seen again adds copies, a new one adds a version, and an
older one that arrives late never displaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.streaming.ledger import Ledger

KEY = "numeroControlePNCP"
REVISION = "dataAtualizacao"


def batch_revisions(contracts: DataFrame) -> DataFrame:
    """One row per (control number, revision time) of a batch, with its copy count."""
    row = F.struct("sequencialContrato", REVISION, "valorGlobal", "dataPublicacaoPncp")
    return contracts.groupBy(KEY, REVISION).agg(F.count(F.lit(1)).alias("copies"), F.first(row).alias("row"))


def combined(revisions: DataFrame) -> DataFrame:
    """Revisions of several batches as those of one."""
    return revisions.groupBy(KEY, REVISION).agg(F.sum("copies").alias("copies"), F.first("row").alias("row"))


REVISIONS = Ledger(batch_revisions, combined, cluster_by=KEY)


def current_rows(revisions: DataFrame) -> DataFrame:
    """One row per control number from its latest revision, with version and copy counts."""
    return revisions.groupBy(KEY).agg(
        F.max_by("row", REVISION).alias("row"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
    ).select(
        KEY,
        "row.sequencialContrato",
        "row.dataAtualizacao",
        "row.valorGlobal",
        "row.dataPublicacaoPncp",
        "versions",
        "copies",
    )


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current contracts under ``root`` (None before the first merge)."""
    revisions = REVISIONS.read(spark, root)
    return current_rows(revisions) if revisions is not None else None
