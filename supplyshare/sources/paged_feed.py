"""Reading the paged contract feed directly, day by day.

The feed serves contracts for a date range in pages: ``{"data": [...],
"paginasRestantes": n}``, HTTP 204 when there is nothing (more), and HTTP 400
with a message naming ``tamanhoPagina`` when the page size is too large.  The
``contract_feed`` data source asks for each day separately.  Days are dealt to a
fixed number of readers that take turns: each waits so long between two requests
that together they keep to one rate, however many days or cores there are.

Read in batches (:func:`read_feed`), the source gives the days it is asked for.
Read as a stream (:func:`start_feed_landing`), its offsets are days: every trigger
asks for the days that have ended since the last one, and a restart goes on after
the last day that was landed.

Per request it retries timeouts, connection errors, HTTP 429 and 5xx with a
capped exponential wait; on a page-size rejection it steps down the size
ladder and resumes from the same *row offset* (not the same page number), so
no record is read twice; any other 400 fails the read.  Each record is yielded
as its raw JSON text with its day and offset; :func:`read_feed` parses it with
the declared contract schema.

Task retries repeat requests, and the feed may change between reads, so land
the result (:func:`land_feed`) before analysing it.

The transport is a picklable callable ``(params: dict) -> (status, body)``;
:class:`HttpTransport` talks to a real endpoint, tests pass a scripted one.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from supplyshare.functions.keys import supplier_tax_id
from supplyshare.sources.storage import Snapshot
from supplyshare.tables import CONTRACT_SCHEMA

Transport = Callable[[dict], tuple[int | None, str | None]]

SCHEMA = "request_day string, record_offset bigint, record string"


class FeedError(RuntimeError):
    """The feed refused a request in a way retries cannot fix."""


@dataclass
class FeedOptions:
    """Request policy of the feed reader."""

    page_sizes: Sequence[int] = (500, 200, 100, 50)
    max_attempts: int = 20
    backoff_base: float = 1.8
    max_wait: float = 120.0
    page_pause: float = 5.0  # seconds between two requests of all readers together
    readers: int = 4
    retry_statuses: Sequence[int] = (429, 500, 502, 503, 504)
    sleep: Callable[[float], None] = field(default=time.sleep)


@dataclass
class HttpTransport:
    """GET ``url`` with the request parameters as the query string; timeouts map to status None."""

    url: str
    timeout: float = 180.0

    def __call__(self, params: dict) -> tuple[int | None, str | None]:
        full = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (TimeoutError, urllib.error.URLError, ConnectionError):
            return None, None


class Paced:
    """A transport that waits for its turn before each request.

    Of ``readers`` readers, each asks once in ``readers`` pauses, the first at once,
    the second one pause later and so on.
    """

    def __init__(self, transport: Transport, opts: FeedOptions, reader: int):
        self.transport, self.sleep = transport, opts.sleep
        self.wait, self.pause = reader * opts.page_pause, opts.readers * opts.page_pause

    def __call__(self, params: dict) -> tuple[int | None, str | None]:
        if self.wait:
            self.sleep(self.wait)
        self.wait = self.pause
        return self.transport(params)


def _request(transport: Transport, params: dict, opts: FeedOptions) -> tuple[int, str | None]:
    for attempt in range(1, opts.max_attempts + 1):
        try:
            status, body = transport(params)
        except (TimeoutError, ConnectionError, OSError):
            status, body = None, None
        if status is not None and status not in opts.retry_statuses:
            return status, body
        if attempt < opts.max_attempts:
            opts.sleep(min(opts.max_wait, opts.backoff_base ** (attempt - 1)))
    raise FeedError(f"no answer after {opts.max_attempts} attempts for {params}")


def read_day(day: str, transport: Transport, opts: FeedOptions):
    """Yield (day, offset, record JSON) for every record published on ``day`` (yyyyMMdd)."""
    sizes = list(opts.page_sizes)
    size_index = 0
    offset = 0
    while True:
        size = sizes[size_index]
        page = offset // size + 1
        skip = offset - (page - 1) * size
        params = {"dataInicial": day, "dataFinal": day, "pagina": page, "tamanhoPagina": size}
        status, body = _request(transport, params, opts)
        if status == 204:
            return
        if status == 400 and body and "tamanhoPagina" in body and size_index + 1 < len(sizes):
            size_index += 1
            continue
        if status != 200:
            raise FeedError(f"HTTP {status} for {params}: {(body or '')[:200]}")
        envelope = json.loads(body)
        data = envelope.get("data") or []
        for i, record in enumerate(data[skip:], start=skip):
            yield (day, (page - 1) * size + i, json.dumps(record, ensure_ascii=False))
        if not data or envelope.get("paginasRestantes") == 0:
            return
        offset = page * size


class ContractFeedReader(DataSourceReader):
    """Reads the given days; also the common part of the stream reader."""

    def __init__(self, days: Sequence[str], transport: Transport, opts: FeedOptions):
        self.days, self.transport, self.opts = list(days), transport, opts

    def partitions(self) -> Sequence[InputPartition]:
        return self.dealt(self.days)

    def dealt(self, days: Sequence[str]) -> Sequence[InputPartition]:
        """The days of each reader, with the reader's number."""
        return [InputPartition((k, days[k :: self.opts.readers])) for k in range(min(self.opts.readers, len(days)))]

    def read(self, partition: InputPartition):
        reader, days = partition.value
        transport = Paced(self.transport, self.opts, reader)
        for day in days:
            yield from read_day(day, transport, self.opts)


class ContractFeedStreamReader(ContractFeedReader, DataSourceStreamReader):
    """Offsets are days: ``{"next": day}`` names the first day that hasn't been read."""

    def __init__(self, first: dt.date, today: Callable[[], dt.date], transport: Transport, opts: FeedOptions):
        ContractFeedReader.__init__(self, [], transport, opts)
        self.first, self.today = first, today

    def initialOffset(self) -> dict:
        return {"next": self.first.isoformat()}

    def latestOffset(self) -> dict:
        """Up to yesterday: today's records are still coming in."""
        return {"next": max(self.first, self.today()).isoformat()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        last = dt.date.fromisoformat(end["next"]) - dt.timedelta(days=1)
        return self.dealt(days_between(dt.date.fromisoformat(start["next"]), last))


def feed_source(days: Sequence[str], transport: Transport, opts: FeedOptions, today: Callable[[], dt.date] = dt.date.today) -> type[DataSource]:
    """A data source class bound to days, transport and policy; as a stream it starts at the first day and goes on."""

    class ContractFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "contract_feed"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ContractFeedReader(days, transport, opts)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return ContractFeedStreamReader(dt.datetime.strptime(days[0], "%Y%m%d").date(), today, transport, opts)

    return ContractFeed


# Executors unpickle the source by value, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def days_between(start: dt.date, end: dt.date) -> list[str]:
    """Every day from ``start`` to ``end`` inclusive, as yyyyMMdd."""
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def _parsed(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        F.to_date("request_day", "yyyyMMdd").alias("request_day"),
        "record_offset",
        F.from_json("record", CONTRACT_SCHEMA, {"mode": "FAILFAST"}).alias("record"),
    )
    return parsed.select("request_day", "record_offset", "record.*").withColumn(
        "supplier_tax_id", supplier_tax_id("tipoPessoa", "niFornecedor")
    )


def read_days(spark: SparkSession, days: Sequence[str], transport: Transport, opts: FeedOptions | None = None) -> DataFrame:
    """Contract records published on the given days (yyyyMMdd), parsed, with request day, offset and supplier id."""
    spark.dataSource.register(feed_source(days, transport, opts or FeedOptions()))
    return _parsed(spark.read.format("contract_feed").load())


def read_feed(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    transport: Transport,
    opts: FeedOptions | None = None,
) -> DataFrame:
    """Contract records published from ``start`` to ``end`` (see :func:`read_days`)."""
    return read_days(spark, days_between(start, end), transport, opts)


def start_feed_landing(
    spark: SparkSession,
    first: dt.date,
    transport: Transport,
    output_path: str,
    checkpoint: str,
    opts: FeedOptions | None = None,
    today: Callable[[], dt.date] = dt.date.today,
) -> StreamingQuery:
    """Land every day from ``first`` to yesterday that isn't in ``output_path`` yet, then stop.

    The checkpoint remembers the last day, and the file sink's log makes each
    day's records appear once, also after a failure midway.
    """
    spark.dataSource.register(feed_source([first.strftime("%Y%m%d")], transport, opts or FeedOptions(), today))
    records = _parsed(spark.readStream.format("contract_feed").load())
    writer = records.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def land_feed(records: DataFrame, output_root: str) -> Snapshot:
    """Write records as UTF-8 JSON Lines (nulls kept) into a new run and publish it only when complete."""
    snap = Snapshot(records.sparkSession, output_root)
    snap.write(records, "contracts", fmt="json")
    snap.commit()
    return snap


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines with the declared contract schema plus the supplier id."""
    schema = T.StructType([*CONTRACT_SCHEMA.fields, T.StructField("supplier_tax_id", T.StringType())])
    return spark.read.schema(schema).json(path)
