"""Registry extract files on shared storage: discovery by name, line reading and CSV loading.

Everything goes through Spark's own file readers, so any store that Spark
reaches will do.  Two ways to load extract files:

* :func:`load_extract_files` finds the files of one kind by name pattern, reads
  them as extract lines and parses them with :mod:`supplyshare.sources.extracts`:
  quoted line breaks, malformed records set apart.  Large files are read by
  several tasks.  Files of different widths are mapped by position, with null
  where a file has fewer columns.
* :func:`read_csv_extract` uses Spark's CSV reader for files known to share
  one single-byte or UTF-8 encoding.  Malformed rows are caught through the
  corrupt-record column after staging to Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyshare.session import scratch_path
from supplyshare.sources import extracts
from supplyshare.tables import ACTIVITY_COLUMNS, text_schema

CORRUPT = "_corrupt_record"


def find_shards(spark: SparkSession, folder: str, pattern: str, ignore_case: bool = False, exclude_suffix: str | None = None) -> list[str]:
    """Files under ``folder`` whose name contains ``pattern``; no match is an error."""
    files = map(unquote, spark.read.option("recursiveFileLookup", True).text(folder).inputFiles())
    fold = str.upper if ignore_case else str
    found = [f for f in files if fold(pattern) in fold(f.rsplit("/", 1)[-1]) and not (exclude_suffix and f.endswith(exclude_suffix))]
    if not found:
        raise extracts.NoMatchingFilesError(f"no file under {folder} matches {pattern!r}")
    return sorted(found)


def _path_part(pattern: str) -> Column:
    """A part of the column ``path``, which Spark lists in percent encoding with plain plus signs."""
    return F.url_decode(F.replace(F.regexp_extract("path", pattern, 1), F.lit("+"), F.lit("%2B")))


def _numbered_lines(spark: SparkSession, paths: Sequence[str], encoding: str) -> tuple[DataFrame, DataFrame]:
    """(lines, splits): extract lines numbered through each file, and the files' first bytes by split.

    Spark reads a large file in splits that know where they start but not at
    which line.  A first pass counts the lines of every split; a line's number
    is its place in the split plus the lines of the splits before.  Both passes
    cut the same files in the same way.
    """
    text = spark.read.option("lineSep", "\n").option("encoding", encoding).text(list(paths))
    rows = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("raw"),
    )
    counts = rows.groupBy("path", "split").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"), F.hex(F.min_by(F.substring("raw", 1, 2), "row")).alias("head")
    )
    stored = scratch_path(spark, "file_splits")
    counts.write.parquet(stored)
    splits = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    end = "\r".encode(encoding)
    raw = F.when(F.substring("raw", -len(end), len(end)) == F.lit(end), F.expr(f"substring(raw, 1, octet_length(raw) - {len(end)})")).otherwise(F.col("raw"))
    lines = rows.join(starts, ["path", "split"]).select(
        _path_part("([^/]*)/[^/]*$").alias("archive"), _path_part("([^/]*)$").alias("member"), (F.col("row") - F.col("first_row") + F.col("before") + 1).alias("line_no"), raw.alias("raw")
    )
    return lines, splits


def read_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Extract lines of plain files: ``archive`` (the folder's name), ``member`` (the file's), ``line_no`` and ``raw``.

    Lines end in a line feed, after which a carriage return is dropped too.  Files
    that start with a UTF-16LE byte-order mark are read again as such.
    """
    lines, splits = _numbered_lines(spark, paths, "UTF-8")
    heads = {unquote(r["path"]): r["head"] for r in splits.where("split = 0").select("path", "head").collect()}
    wide = [path for path, head in heads.items() if head == "FFFE"]
    if not wide:
        return lines
    lines, _ = _numbered_lines(spark, wide, "UTF-16LE")
    others = [path for path in heads if path not in wide]
    return lines.unionByName(_numbered_lines(spark, others, "UTF-8")[0]) if others else lines


def load_extract_files(spark: SparkSession, folder: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """(table, rejected) for one extract kind from the files under ``folder``."""
    if kind == "activities":
        paths = find_shards(spark, folder, extracts.LOOKUP_PATTERN, ignore_case=True, exclude_suffix=".zip")
    else:
        paths = find_shards(spark, folder, extracts.KIND_PATTERNS[kind])
    return extracts.load_extract(read_file_lines(spark, paths), kind)


def load_lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """The optional activity lookup: an empty typed table when no lookup file exists."""
    try:
        table, _ = load_extract_files(spark, folder, "activities")
    except extracts.NoMatchingFilesError:
        return spark.createDataFrame([], text_schema(ACTIVITY_COLUMNS))
    return table.select(*ACTIVITY_COLUMNS)


def read_csv_extract(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    encoding: str = "ISO-8859-1",
    multiline: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(good, rejected) rows of headerless ';'-separated files, every column as text.

    Rows whose field count differs from ``columns`` land in ``rejected`` with
    their raw text.  The parse is staged to Parquet once, so both outputs (and
    their counts) come from the same parse whatever columns are selected later.
    """
    schema = text_schema(columns).add(T.StructField(CORRUPT, T.StringType()))
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    parsed = spark.read.csv(
        list(paths),
        schema=schema,
        sep=";",
        encoding="ISO-8859-1" if encoding.lower().replace("_", "-") in ("latin-1", "latin1") else encoding,
        quote='"',
        escape='"',
        header=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT,
        multiLine=multiline,
    ).withColumn("source_file", F.input_file_name())
    stage = scratch_path(spark, "csv_stage")
    parsed.write.parquet(stage)
    staged = spark.read.parquet(stage)
    good = staged.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = staged.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("raw_text"))
    return good, rejected
