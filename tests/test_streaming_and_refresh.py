"""Streams over several files equal the batch answers; restarts resume; a failed refresh keeps the old snapshot."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from supplyshare.operators import kpis
from supplyshare.operators.contracts import eligible_rows
from supplyshare.operators.matching import match_weights
from supplyshare.plans import refresh
from supplyshare.plans.feed import collect_contracts_feed
from supplyshare.plans import reference_sql as sql
from supplyshare.plans.stages import Stages
from supplyshare.sources.storage import latest_snapshot
from supplyshare.streaming import jobs, versions
from supplyshare.streaming.ledger import live_runs
from supplyshare.tables import table_path
from supplyshare.tables import CONTRACT_SCHEMA


def split_contracts(spark, base, parts=4):
    """Copy the contracts into a landing folder as several files, in shuffled order."""
    folder = tempfile.mkdtemp(prefix="supplyshare-landing-")
    contracts = spark.read.parquet(table_path(base, "contracts"))
    contracts.orderBy(F.rand(7)).repartition(parts).write.parquet(f"{folder}/landing")
    return f"{folder}/landing", folder


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_daily_series_stream_over_many_files(spark, odd):
    landing, folder = split_contracts(spark, odd)
    stages = Stages(spark, odd)
    weights = match_weights(stages.registry, stages.inputs.activities)
    weights.write.parquet(f"{folder}/weights")
    w = spark.read.parquet(f"{folder}/weights")
    run(jobs.start_daily_series(spark, landing, w, f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1))
    result = jobs.daily_series().read(spark, f"{folder}/out")
    oracle.compare(result, sql.KPI_DAILY_SERIES, odd)
    jobs.daily_series().compact(spark, f"{folder}/out")
    oracle.compare(jobs.daily_series().read(spark, f"{folder}/out"), sql.KPI_DAILY_SERIES, odd)


def test_a_hot_supplier_reaches_the_weights_as_one_row_per_day(spark):
    from builders import contract

    rows = [contract("00000001000100", day=f"2026-03-0{1 + k % 2}T10:00:00", value="1.00") for k in range(5000)]
    weights = spark.createDataFrame([("00000001000100", 2)], "tax_id string, weight long")
    joined = kpis.weighted_totals(eligible_rows(spark.createDataFrame(rows, CONTRACT_SCHEMA)), weights, {"day": F.col("dataPublicacaoPncp")})
    assert sorted((r._n, r.weight) for r in joined.collect()) == [(2500, 2), (2500, 2)]
    days = jobs.daily_series(weights).entries(spark.createDataFrame(rows, CONTRACT_SCHEMA)).collect()
    assert [(r.n_contracts, int(r.total_value)) for r in days] == [(5000, 5000)] * 2


def test_participation_stream_restart_does_not_double_count(spark, odd):
    landing, folder = split_contracts(spark, odd, parts=2)
    stages = Stages(spark, odd)
    match_weights(stages.registry, stages.inputs.activities).write.parquet(f"{folder}/weights")
    w = spark.read.parquet(f"{folder}/weights")
    run(jobs.start_participation(spark, landing, w, f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1))
    # a restart with the same checkpoint finds nothing new and keeps the totals
    run(jobs.start_participation(spark, landing, w, f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1))
    result = jobs.current_participation(spark, f"{folder}/out")
    oracle.compare(result, sql.KPI_PARTICIPATION, odd)


def test_upsert_stream_and_idempotent_merge(spark, odd):
    landing, folder = split_contracts(spark, odd, parts=3)
    run(jobs.start_upsert(spark, landing, f"{folder}/out", f"{folder}/ck", max_files_per_trigger=1))
    oracle.compare(versions.current_table(spark, f"{folder}/out"), sql.UPSERT_CONTRACT_VERSIONS, odd)
    batch = spark.read.parquet(landing).select("*", F.col("_metadata.file_path").alias("origin"))
    assert versions.REVISIONS.merge(batch, f"{folder}/out") is False
    assert len(live_runs(spark, f"{folder}/out")) == 3
    versions.REVISIONS.compact(spark, f"{folder}/out")
    assert len(live_runs(spark, f"{folder}/out")) == 1
    oracle.compare(versions.current_table(spark, f"{folder}/out"), sql.UPSERT_CONTRACT_VERSIONS, odd)


def test_new_checkpoints_neither_lose_nor_double_records(spark, odd):
    landing, folder = split_contracts(spark, odd, parts=1)
    weights = spark.createDataFrame([], "tax_id string, weight long")
    for checkpoint in ("first", "second"):
        run(jobs.start_upsert(spark, landing, f"{folder}/out", f"{folder}/{checkpoint}"))
        run(jobs.start_participation(spark, landing, weights, f"{folder}/share", f"{folder}/share-{checkpoint}"))
        if checkpoint == "first":
            copies = versions.current_table(spark, f"{folder}/out").agg(F.sum("copies")).first()[0]
            before = jobs.current_participation(spark, f"{folder}/share").first()
            # a made-up contract that arrives before the stream gets its new checkpoint
            row = spark.read.schema(CONTRACT_SCHEMA).parquet(landing).where("niFornecedor is not null and tipoPessoa = 'PJ'").first().asDict()
            new = row | {"numeroControlePNCP": "made-up-1-000001/2026"}
            spark.createDataFrame([tuple(new[f.name] for f in CONTRACT_SCHEMA)], CONTRACT_SCHEMA).write.mode("append").parquet(landing)
    current = versions.current_table(spark, f"{folder}/out")
    assert current.where("numeroControlePNCP = 'made-up-1-000001/2026'").count() == 1
    assert current.agg(F.sum("copies")).first()[0] == copies + 1
    assert jobs.current_participation(spark, f"{folder}/share").first().total_contracts == before.total_contracts + 1


def test_feed_stream_lands_each_record_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="supplyshare-feed-")
    spark.read.parquet(table_path(odd, "feed_pages")).repartition(3).write.parquet(f"{folder}/pages")
    run(jobs.start_feed_collection(spark, f"{folder}/pages", f"{folder}/out", f"{folder}/ck",
                                   max_files_per_trigger=1))
    got = spark.read.parquet(f"{folder}/out")
    expected = collect_contracts_feed(spark, odd)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    # a restart with the same checkpoint lands nothing twice
    run(jobs.start_feed_collection(spark, f"{folder}/pages", f"{folder}/out", f"{folder}/ck"))
    assert spark.read.parquet(f"{folder}/out").count() == expected.count()


def test_failed_refresh_keeps_previous_snapshot(spark, tiny):
    root = tempfile.mkdtemp(prefix="supplyshare-refresh-")
    first = refresh.run_refresh(spark, tiny, root)
    bad = spark.read.parquet(table_path(tiny, "contracts")).withColumn(
        "niFornecedor", F.when(F.lit(True), F.raise_error(F.lit("source failed midway")))
    )
    with pytest.raises(Exception):
        refresh.run_refresh(spark, tiny, root, contracts=bad)
    latest = latest_snapshot(spark, root)
    assert latest.run == first.run
    assert latest.read("registry").count() == first.read("manifest").where("table_name = 'registry'").first()[1]
    assert os.path.isdir(latest.folder)


def test_bucketed_registry_joins_without_exchange(spark, tiny):
    from supplyshare.sources.storage import save_bucketed

    root = tempfile.mkdtemp(prefix="supplyshare-bucketed-")
    registry = Stages(spark, tiny).registry
    save_bucketed(registry, "registry_bucketed_a", f"{root}/a", "tax_id", 4)
    save_bucketed(registry.select("tax_id", "state"), "registry_bucketed_b", f"{root}/b", "tax_id", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("registry_bucketed_a").join(spark.table("registry_bucketed_b"), "tax_id")
        import contextlib
        import io

        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
        assert "Exchange" not in buf.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS registry_bucketed_a")
        spark.sql("DROP TABLE IF EXISTS registry_bucketed_b")


def test_refresh_command_line(spark, tiny, tmp_path, capsys):
    from supplyshare.__main__ import main

    assert main(["refresh", tiny, str(tmp_path / "snapshots")]) == 0
    out = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(refresh.TABLES) <= set(out)
    assert latest_snapshot(spark, str(tmp_path / "snapshots")).folder == out["snapshot"]


def test_merge_keeps_the_latest_revision_and_ignores_repeats(spark, tmp_path):
    from builders import contract

    root = str(tmp_path / "current")
    old = contract("1", control="C-1", updated="2026-03-01T00:00:00", value="10.00")
    new = contract("1", control="C-1", updated="2026-04-01T00:00:00", value="20.00")

    def merge(rows, origin):
        return versions.REVISIONS.merge(spark.createDataFrame(rows, CONTRACT_SCHEMA), root, origin)

    def current():
        row = versions.current_table(spark, root).first()
        return row.dataAtualizacao, str(row.valorGlobal), row.versions, row.copies

    assert versions.current_table(spark, root) is None
    assert merge([new], "2026-04") and merge([old, old], "2026-05")
    assert not merge([old], "2026-05")
    assert current() == ("2026-04-01T00:00:00", "20.0000", 2, 3)
    versions.REVISIONS.compact(spark, root)
    assert current() == ("2026-04-01T00:00:00", "20.0000", 2, 3)
    # Origins stay known after compaction, and merges go on from there.
    assert not merge([old], "2026-04") and merge([new], "2026-06")
    versions.REVISIONS.compact(spark, root)
    assert current() == ("2026-04-01T00:00:00", "20.0000", 2, 4)
    assert len(live_runs(spark, root)) == 1


def test_registry_report(spark, tiny, tmp_path):
    snap = refresh.run_refresh(spark, tiny, str(tmp_path / "snap"))
    report = refresh.registry_report(snap)
    assert report["rows"] == snap.read("registry").count()
    assert len(report["top_states"]) <= 10 and len(report["sample"]) <= 5
