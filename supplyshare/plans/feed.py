"""Contract feed queries: landed records and the request audit, from the feed's response log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.functions.dates import compact_date
from supplyshare.session import scratch_path
from supplyshare.sources import feed
from supplyshare.sources.paged_feed import FeedOptions, Transport, days_between, land_feed, read_days
from supplyshare.tables import Inputs


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).require("feed_pages").feed_pages


def collect_contracts_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record of the feed exactly once, with its supplier tax id."""
    return feed.collect_contracts(_pages(spark, base_dir))


def feed_request_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.request_audit(_pages(spark, base_dir))


def feed_day_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each collector obtained every record of each day, so that no figures come from partial data."""
    return feed.day_completeness(_pages(spark, base_dir))


def land_collected_feed(spark: SparkSession, base_dir: str, output_root: str):
    """Land every feed record once, with all its fields and supplier id, as UTF-8 JSON Lines.

    The records go into a new snapshot run under ``output_root`` and are
    published only when the whole write has succeeded, so readers keep the
    previous landing until then; a rerun lands the same records, each once.
    Returns the published snapshot (read it with ``paged_feed.read_landed``).
    """
    return land_feed(feed.landed_records(_pages(spark, base_dir)), output_root)


def collect_new_days(spark: SparkSession, pages: DataFrame, until: dt.date, transport: Transport, opts: FeedOptions | None = None) -> DataFrame:
    """All contract records up to ``until``, asking the feed only for days that the logged responses don't cover whole.

    ``pages`` is the log of earlier requests.  A day that some collector obtained
    completely is taken from there (from the first such collector); every other
    day from the first logged one on is asked for again, all at one request rate.
    Returns the records with ``newly_collected``.  New days are stored before they
    are used, so the feed is asked once.
    """
    complete = feed.day_completeness(pages).where("complete").groupBy("request_day").agg(F.min("collector").alias("collector"))
    # One row for each calendar day.
    done = {r["day"] for r in complete.select(compact_date("request_day").alias("day")).collect()}
    first = pages.agg(F.min("data_inicial")).first()[0]
    wanted = days_between(dt.datetime.strptime(first, "%Y%m%d").date(), until) if first else []
    kept = feed.collect_contracts(pages).join(complete, ["collector", "request_day"], "left_semi").drop("collector")
    kept = kept.where(F.col("request_day") <= F.lit(until)).withColumn("newly_collected", F.lit(False))
    missing = [day for day in wanted if day not in done]
    if not missing:
        return kept
    path = scratch_path(spark, "new_feed_days")
    asked = read_days(spark, missing, transport, opts).withColumn("collector", F.lit(None).cast("string"))
    feed.collected_view(asked).drop("collector").withColumn("newly_collected", F.lit(True)).write.parquet(path)
    return kept.unionByName(spark.read.parquet(path))
