"""Session settings and the shared work area.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
snapshots go under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only a local session with no such setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# SQL settings the jobs rely on.  They are session-level, so they are applied
# at run time to whatever session the caller owns.
SQL_SETTINGS = {
    # Re-plan joins and partition counts from runtime statistics, split skewed
    # join partitions (a single supplier or buyer can hold a large share of
    # contracts) and coalesce small shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With CSV column pruning, which rows count as malformed depends on the
    # columns selected; turn it off so rejections are stable.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators rely on and return the session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "supplyshare") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When it is unset, a local session gets a new temporary folder (and sets it
    as the checkpoint folder); any other session must be configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="supplyshare-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_id() -> str:
    """A sortable id for one run: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work area for one run of ``name``."""
    return f"{work_dir(spark)}/{name}/{run_id()}"
