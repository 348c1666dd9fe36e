"""Command line: ``python -m supplyshare refresh INPUTS OUTPUT``.

Runs a full refresh (registry, eligible and matched contracts, KPI tables)
from the input tables under INPUTS into a new snapshot under OUTPUT and prints
its manifest.  With ``--from-raw``, INPUTS holds the raw extract lines and feed
responses instead.  Meant to be called by an outside scheduler, for example once a
month after a new registry release; with ``--master`` unset it runs on the
session the environment provides (``spark-submit``) or locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from supplyshare.plans.refresh import MANIFEST, run_refresh, run_refresh_from_raw
from supplyshare.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m supplyshare")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every table into a new snapshot")
    refresh.add_argument("inputs", help="folder holding the input tables")
    refresh.add_argument("output", help="snapshot root on shared storage")
    refresh.add_argument("--from-raw", action="store_true", help="load extract_lines and feed_pages first")
    refresh.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName("supplyshare-refresh").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(existing or builder.getOrCreate())
    try:
        run = run_refresh_from_raw if args.from_raw else run_refresh
        snap = run(spark, args.inputs, args.output)
        for row in snap.read(MANIFEST).collect():
            print(*row, sep="\t")
        print(f"snapshot\t{snap.folder}")
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
