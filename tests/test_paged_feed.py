"""The paged feed reader against a scripted, made-up feed (no network)."""

import datetime as dt
import json
from decimal import Decimal

import sys

import pytest
from pyspark import cloudpickle

from supplyshare.sources.paged_feed import ContractFeedReader, FeedError, FeedOptions, land_feed, read_day, read_feed, read_landed, start_feed_landing
from supplyshare.sources.storage import latest_snapshot
from supplyshare.tables import CONTRACT_SCHEMA


class ScriptedFeed:
    """Serves made-up records per day; fails as scripted, keyed by (day, page, size, attempt)."""

    def __init__(self, records_per_day, failures=None, max_size=None):
        self.records = records_per_day
        self.failures = failures or {}
        self.max_size = max_size
        self.seen = {}

    def __call__(self, params):
        key = (params["dataInicial"], params["pagina"], params["tamanhoPagina"])
        attempt = self.seen[key] = self.seen.get(key, 0) + 1
        scripted = self.failures.get((*key, attempt))
        if scripted == "timeout":
            raise TimeoutError("made-up timeout")
        if scripted is not None:
            return scripted
        size = params["tamanhoPagina"]
        if self.max_size and size > self.max_size and params["pagina"] > 1:
            return 400, json.dumps({"message": "tamanhoPagina acima do permitido"})
        rows = self.records.get(params["dataInicial"], [])
        page = rows[(params["pagina"] - 1) * size: params["pagina"] * size]
        if not page:
            return 204, None
        remaining = max(0, -(-len(rows) // size) - params["pagina"])
        return 200, json.dumps({"data": page, "paginasRestantes": remaining})


# Executors unpickle the scripted feed by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def records(day, n):
    return [{"numeroControlePNCP": f"{day}-{i}", "tipoPessoa": "PJ", "niFornecedor": f"{i:014d}",
             "valorGlobal": 10.25 + i, "dataPublicacaoPncp": f"{day[:4]}-{day[4:6]}-{day[6:]}T10:00:00",
             "orgaoEntidade": {"cnpj": "1", "razaoSocial": "Órgão"}} for i in range(n)]


def no_wait():
    return FeedOptions(page_sizes=(4, 3, 2), page_pause=0.0, sleep=lambda s: None, max_attempts=5)


def test_retries_then_size_change_gives_every_record_once():
    feed = ScriptedFeed(
        {"20260101": records("20260101", 11)},
        failures={("20260101", 1, 4, 1): "timeout", ("20260101", 1, 4, 2): (503, None)},
        max_size=3,
    )
    got = list(read_day("20260101", feed, no_wait()))
    offsets = [o for _, o, _ in got]
    assert offsets == list(range(11))
    assert [json.loads(r)["numeroControlePNCP"] for _, _, r in got] == [f"20260101-{i}" for i in range(11)]


def test_other_400_fails():
    feed = ScriptedFeed({"20260101": records("20260101", 2)}, failures={("20260101", 1, 4, 1): (400, "bad")})
    with pytest.raises(FeedError):
        list(read_day("20260101", feed, no_wait()))


def test_empty_day_ends_its_partition():
    assert list(read_day("20260102", ScriptedFeed({}), no_wait())) == []


def test_read_and_land_feed(spark, tmp_path):
    feed = ScriptedFeed({"20260101": records("20260101", 5), "20260103": records("20260103", 2)}, max_size=3)
    df = read_feed(spark, dt.date(2026, 1, 1), dt.date(2026, 1, 3), feed, no_wait())
    rows = df.orderBy("request_day", "record_offset").collect()
    assert len(rows) == 7
    assert rows[0].valorGlobal == Decimal("10.2500") and rows[0].supplier_tax_id == "00000000000000"
    snap = land_feed(df, str(tmp_path / "landing"))
    landed = read_landed(spark, snap.path("contracts"))
    assert landed.count() == 7
    assert landed.where("orgaoEntidade.razaoSocial = 'Órgão'").count() == 7
    assert latest_snapshot(spark, str(tmp_path / "landing")).run == snap.run
    assert "supplier_tax_id" not in CONTRACT_SCHEMA.fieldNames()


def test_a_page_without_a_count_of_the_rest_is_not_the_last():
    # made-up feed whose pages never say how many are left
    def transport(params):
        page = params["pagina"]
        return (200, json.dumps({"data": [{"n": page}] * params["tamanhoPagina"]})) if page <= 3 else (204, None)

    rows = list(read_day("20260101", transport, FeedOptions(page_sizes=(2,), sleep=lambda _: None)))
    assert [offset for _, offset, _ in rows] == list(range(6))


@pytest.mark.parametrize("n_days", [1, 3, 40])
def test_all_readers_together_keep_to_one_rate(n_days):
    days = [f"202601{k:02}" for k in range(1, n_days + 1)]
    asked, clock = [], [0.0]
    feed = ScriptedFeed({day: records(day, 5) for day in days})

    def transport(params):
        asked.append(clock[0])
        return feed(params)

    def sleep(seconds):
        clock[0] += seconds

    reader = ContractFeedReader(days, transport, FeedOptions(page_sizes=(2,), page_pause=5.0, readers=4, sleep=sleep))
    for partition in reader.partitions():
        clock[0] = 0.0  # readers start together
        list(reader.read(partition))
    asked.sort()
    assert len(asked) == 3 * n_days
    assert all(later - earlier >= 5 for earlier, later in zip(asked, asked[1:]))


class LoggedFeed(ScriptedFeed):
    """Notes every day that is asked for as a file, as readers run in processes of their own."""

    def __init__(self, records_per_day, folder):
        super().__init__(records_per_day)
        self.folder = folder

    def __call__(self, params):
        (self.folder / params["dataInicial"]).touch()
        return super().__call__(params)


def test_stream_asks_only_for_days_not_landed(spark, tmp_path):
    def land(today, name):
        asked = tmp_path / name
        asked.mkdir()
        feed = LoggedFeed({day: records(day, 3) for day in ("20260101", "20260103", "20260104")}, asked)
        query = start_feed_landing(spark, dt.date(2026, 1, 1), feed, f"{tmp_path}/out", f"{tmp_path}/checkpoint", no_wait(), lambda: today)
        query.awaitTermination()
        assert query.exception() is None
        landed = spark.read.parquet(f"{tmp_path}/out").groupBy("request_day").count().collect()
        return sorted(p.name for p in asked.iterdir()), {r["request_day"].day: r["count"] for r in landed}

    assert land(dt.date(2026, 1, 4), "first") == (["20260101", "20260102", "20260103"], {1: 3, 3: 3})
    assert land(dt.date(2026, 1, 4), "again") == ([], {1: 3, 3: 3})
    assert land(dt.date(2026, 1, 6), "later") == (["20260104", "20260105"], {1: 3, 3: 3, 4: 3})


def test_only_incomplete_days_are_asked_for(spark, tmp_path):
    from supplyshare.plans.feed import collect_new_days
    from supplyshare.tables import FEED_PAGE_SCHEMA

    days = {f"2026010{k}": records(f"2026010{k}", 3) for k in range(1, 6)}

    def response(day, rows, remaining, collector="a"):
        body = json.dumps({"data": rows, "paginasRestantes": remaining})
        return (collector, day, day, 1, 3, 1, 200, body, dt.datetime(2026, 1, 9))

    # Day 1 is whole, day 2 has a page missing, day 3 was never asked for, day 4 is whole at the second collector.
    log = [response("20260101", days["20260101"], 0), response("20260102", days["20260102"][:2], 1),
           response("20260104", days["20260104"][:1], 2), response("20260104", days["20260104"], 0, "b")]
    pages = spark.createDataFrame(log, FEED_PAGE_SCHEMA)
    found = collect_new_days(spark, pages, dt.date(2026, 1, 5), LoggedFeed(days, tmp_path), no_wait())
    rows = sorted((r.request_day.day, r.record_offset, r.numeroControlePNCP, r.newly_collected) for r in found.collect())
    assert rows == [(k, i, f"2026010{k}-{i}", k in (2, 3, 5)) for k in range(1, 6) for i in range(3)]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["20260102", "20260103", "20260105"]
    # Nothing is asked for when all days are there.
    assert collect_new_days(spark, pages, dt.date(2026, 1, 1), None).count() == 3
