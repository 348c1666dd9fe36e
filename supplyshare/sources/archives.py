"""Reading registry extracts straight from ZIP archives, as extract lines.

Registry releases arrive as ZIP archives of headerless CSV files.  The
``zip_lines`` data source reads them without unpacking to local disk: one input
partition per archive, members streamed in chunks and split into lines, so a
multi-gigabyte member never sits in memory.  Each line becomes a row of the
extract-line layout (archive, member, line_no, raw bytes without the line
break), which :mod:`supplyshare.sources.extracts` decodes and parses; reading
an archive and reading pre-split lines therefore give the same tables.

Line breaks are ``\\n`` (a trailing ``\\r`` is dropped), or ``\\n\\0`` in members
that start with a UTF-16LE byte-order mark.  A member cannot be split while it
is being decompressed, so large archives should be followed by a repartition
when the next step is expensive per line; the extract parser shuffles by file
and block anyway.

Archives are checked on the driver by reading only their central directory.
An archive that cannot be opened is reported and skipped; the read fails only
when no archive can be opened.  A member whose data turns out to be corrupt
while it is read yields one row with its error instead of lines.

Paths must be readable by every executor (a shared or mounted file system).
"""

from __future__ import annotations

import json
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "archive string, member string, line_no bigint, raw binary, error string"

ARROW_SCHEMA = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("raw", pa.binary()), ("error", pa.string())])

# Bytes read from a member per step.
CHUNK = 8 << 20

# Lines handed to Spark at once.
BATCH_LINES = 10_000
BATCH_BYTES = 8 << 20

UTF16_BOM = b"\xff\xfe"


class NoReadableArchiveError(FileNotFoundError):
    """None of the given archives can be opened."""


def _archive_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _split_lines(stream, chunk: int = CHUNK) -> Iterator[bytes]:
    """Lines of a binary stream without their breaks; UTF-16LE members split on b'\\n\\0'."""
    head = stream.read(chunk)
    while 0 < len(head) < len(UTF16_BOM):
        more = stream.read(chunk)
        if not more:
            break
        head += more
    wide = head.startswith(UTF16_BOM)
    sep, cr = (b"\n\x00", b"\r\x00") if wide else (b"\n", b"\r")
    buf = head
    while True:
        start = 0
        while True:
            i = buf.find(sep, start)
            while wide and i != -1 and i % 2 == 1:
                i = buf.find(sep, i + 1)
            if i == -1:
                break
            line = buf[start:i]
            yield line[: -len(cr)] if line.endswith(cr) else line
            start = i + len(sep)
        buf = buf[start:]
        more = stream.read(chunk)
        if not more:
            break
        buf += more
    if buf:
        yield buf[: -len(cr)] if buf.endswith(cr) else buf


def _batch(archive: str, member: str, first: int | None, lines: list, error: str | None = None) -> pa.RecordBatch:
    """Lines numbered from ``first`` on, or one row with an error."""
    numbers = [None] if first is None else range(first, first + len(lines))
    columns = [[archive] * len(lines), [member] * len(lines), numbers, lines, [error] * len(lines)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ARROW_SCHEMA.types, strict=True)], schema=ARROW_SCHEMA)


class ZipLinesReader(DataSourceReader):
    def __init__(self, options):
        self.paths = json.loads(options["paths"])

    def partitions(self) -> Sequence[InputPartition]:
        """One partition for each member of each archive."""
        members = []
        for path in self.paths:
            with zipfile.ZipFile(path) as zf:
                members += [InputPartition((path, k)) for k, info in enumerate(zf.infolist()) if not info.is_dir()]
        return members

    def read(self, partition: InputPartition):
        """The lines of a member, or one error row and no lines if it can't be read to its end.

        The member is read twice: its checksum is only known after the last byte.
        """
        path, place = partition.value
        archive = _archive_name(path)
        with zipfile.ZipFile(path) as zf:
            info = zf.infolist()[place]
            try:
                with zf.open(info) as stream:
                    while stream.read(1 << 20):
                        pass
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError) as exc:
                yield _batch(archive, info.filename, None, [None], f"{type(exc).__name__}: {exc}")
                return
            with zf.open(info) as stream:
                first, lines, size = 1, [], 0
                for line in _split_lines(stream):
                    lines.append(line)
                    size += len(line)
                    if size >= BATCH_BYTES or len(lines) >= BATCH_LINES:
                        yield _batch(archive, info.filename, first, lines)
                        first, lines, size = first + len(lines), [], 0
                if lines:
                    yield _batch(archive, info.filename, first, lines)


class ZipLinesSource(DataSource):
    """``spark.read.format("zip_lines").option("paths", json_list).load()``."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ZipLinesReader(self.options)


# Executors unpickle the source by value, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def check_archives(paths: Sequence[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """(readable paths, [(archive, error)]) from each archive's central directory only."""
    good, bad = [], []
    for p in paths:
        try:
            with zipfile.ZipFile(p) as zf:
                zf.infolist()
            good.append(p)
        except (zipfile.BadZipFile, OSError) as exc:
            bad.append((_archive_name(p), f"{type(exc).__name__}: {exc}"))
    return good, bad


def read_zip_archives(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(lines, failures): extract lines of every readable archive, and one row per unreadable archive or member.

    Raises :class:`NoReadableArchiveError` when no archive can be opened.
    """
    good, bad = check_archives(paths)
    if not good:
        raise NoReadableArchiveError(f"none of {len(paths)} archives can be read: {bad}")
    spark.dataSource.register(ZipLinesSource)
    rows = spark.read.format("zip_lines").option("paths", json.dumps(good)).load()
    lines = rows.where(F.col("error").isNull()).drop("error")
    failures = rows.where(F.col("error").isNotNull()).select("archive", "member", "error")
    if bad:
        failures = failures.unionByName(
            spark.createDataFrame(bad, "archive string, error string").withColumn(
                "member", F.lit(None).cast("string")
            )
        )
    return lines, failures
