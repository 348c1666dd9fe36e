"""Registry extract queries: from raw extract lines to parsed tables and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyshare.session import scratch_path
from supplyshare.sources import extracts, storage
from supplyshare.tables import Inputs


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).require("extract_lines").extract_lines


def load_companies_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies parsed by position from every companies file; malformed records left out."""
    table, _ = extracts.load_extract(_lines(spark, base_dir), "companies")
    return table


def load_establishments_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments parsed from files in any of the three encodings into 23 columns."""
    table, _ = extracts.load_extract(_lines(spark, base_dir), "establishments")
    return table


def load_tax_regime_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = extracts.load_extract(_lines(spark, base_dir), "tax_regime")
    return table


def load_activity_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The optional activity lookup; empty with both columns when no lookup file exists."""
    table, _ = extracts.load_extract(_lines(spark, base_dir), "activities", require=False)
    return table.select("code", "description")


def shards_by_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract files of each registry kind with their line counts; fails if a registry kind is absent."""
    return extracts.shard_inventory(
        _lines(spark, base_dir), required=("companies", "establishments", "tax_regime")
    )


def decode_registry_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.decode_lines(_lines(spark, base_dir)).select("member", "line_no", "encoding", "text")


def quarantine_malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rejected = extracts.malformed_records(_lines(spark, base_dir))
    return rejected.select("member", "line_no", "n_fields", "expected_fields")


# Jobs that store what the queries above compute --------------------------------


def store_extract(spark: SparkSession, base_dir: str, kind: str, output_root: str) -> dict[str, int]:
    """Parse one extract kind and publish it with its rejected records; returns accepted and rejected counts.

    The tables go into a new snapshot run under ``<output_root>/<kind>`` (the
    kind's table and ``rejected``, with raw text), published when complete, so
    the new table replaces the earlier one for readers only once it is whole.
    Establishments are parsed once and then appended file by file to the run's table.
    """
    lines = _lines(spark, base_dir)
    table, rejected = extracts.load_extract(lines, kind, require=kind != "activities")
    snap = storage.Snapshot(spark, f"{output_root}/{kind}")
    counts = {"rejected": snap.write(rejected, "rejected")}
    if kind != "establishments":
        counts["accepted"] = snap.write(table, kind)
    else:
        parsed = scratch_path(spark, "parsed_extract")
        storage.write_table(table, parsed)
        table = spark.read.parquet(parsed)
        members = [r["member"] for r in table.select("member").distinct().orderBy("member").collect()]
        snap.write(table.limit(0), kind)
        for m in members:
            storage.append_table(table.where(table["member"] == m), snap.path(kind))
        counts["accepted"] = storage.stored_rows(spark, snap.path(kind))
    snap.commit()
    return counts


def store_quarantine(spark: SparkSession, base_dir: str, output_root: str) -> int:
    """Publish every malformed registry extract record, with its raw text, as a snapshot under ``output_root``."""
    snap = storage.Snapshot(spark, output_root)
    n = snap.write(extracts.malformed_records(_lines(spark, base_dir)), "quarantine")
    snap.commit()
    return n
