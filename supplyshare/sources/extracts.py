"""Registry extract files: encoding detection, CSV records and positional layouts.

Registry extracts are headerless, ';'-separated text files with every field in
double quotes, delivered as lines of bytes (one row per line, see
``tables.EXTRACT_LINE_SCHEMA``).  This module turns those lines into records
without ever gathering a whole file in one task:

1. **Encoding** is ISO-8859-1, except for establishments, whose files are
   checked one by one: UTF-16LE with a BOM, UTF-8 with a BOM or valid non-ASCII
   UTF-8, else ISO-8859-1.
2. **Records** may span lines when a quoted field holds a line break.  Only
   lines with an odd number of quotes open or close such a record, and they are
   rare: numbering them per file gives the line ranges of all records of several
   lines.  Every other line is a record of its own and never shuffled.
3. **Field counts** come from the separators outside quotes, added up line by
   line, so a malformed record is known before its text is put together.  A quote
   that is never closed makes the rest of its file one record; it is counted and
   rejected like any other, while its lines stay where they are.
4. **Fields** are split with one regular expression.  Quotes are removed, doubled
   quotes become one, and an empty field is null.

Malformed records are kept apart with their file and first line number so they
can be counted and inspected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.session import scratch_path
from supplyshare.tables import (
    ACTIVITY_COLUMNS,
    COMPANY_COLUMNS,
    ESTABLISHMENT_COLUMNS,
    TAX_REGIME_COLUMNS,
)

UTF16 = "UTF-16LE"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Lines of one file that are numbered together when open quotes are counted.
BLOCK_LINES = 1 << 16

# Lines of one file that look up the records of several lines around them together.
STRETCH_LINES = 256

# Longer records are malformed.
MOST_RECORD_BYTES = 128 << 20

# File-name patterns of each registry extract kind.
KIND_PATTERNS = {
    "companies": "EMPRECSV",
    "establishments": "ESTABELE",
    "tax_regime": "SIMPLES",
}
LOOKUP_PATTERN = "CNAE"

# A field: characters other than ';' and quotes, or quoted parts, up to the next ';' outside quotes.
# The possessive repeats keep the matcher from recursing once per character.
FIELD_PATTERN = r'(?:^|(?<=;))((?:[^";]++|"[^"]*+")*+)'


class NoMatchingFilesError(FileNotFoundError):
    """No extract file name matches the requested kind."""


class UndecodableFileError(ValueError):
    """A file decodes under none of the supported encodings."""


def kind_of(member: Column) -> Column:
    """The registry kind of a file name, or null when it matches no pattern."""
    expr = F.when(member.contains(KIND_PATTERNS["companies"]), F.lit("companies"))
    expr = expr.when(member.contains(KIND_PATTERNS["establishments"]), F.lit("establishments"))
    expr = expr.when(member.contains(KIND_PATTERNS["tax_regime"]), F.lit("tax_regime"))
    return expr.when(F.upper(member).contains(LOOKUP_PATTERN), F.lit("activities"))


def select_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the files of one kind; the lookup kind excludes names ending in '.zip'."""
    member = F.col("member")
    if kind == "activities":
        cond = F.upper(member).contains(LOOKUP_PATTERN) & ~member.endswith(".zip")
    else:
        cond = member.contains(KIND_PATTERNS[kind])
    return lines.where(cond)


def shard_inventory(lines: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """One row per extract file: archive, kind and line count (blank lines included).

    Fails when a kind in ``required`` has no file.  The inventory holds one
    row per file, so the check reads only that small aggregate.
    """
    kind = kind_of(F.col("member"))
    inventory = (
        lines.where(kind.isNotNull())
        .groupBy("member", "archive")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("member", "archive", kind_of(F.col("member")).alias("kind"), "n_lines")
    )
    if required:
        present = {r["kind"] for r in inventory.select("kind").distinct().collect()}
        missing = [k for k in required if k not in present]
        if missing:
            raise NoMatchingFilesError(f"no extract file matches: {', '.join(missing)}")
    return inventory


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder.  Spark then knows its size, and broadcasts it only if it is small."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Encoding -----------------------------------------------------------------


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file with its encoding, decided from line 1 and every line's bytes."""
    as_text = F.col("raw").cast("string")
    first = F.hex(F.substring(F.min_by("raw", "line_no"), 1, 3))
    stats = lines.groupBy("member").agg(
        first.alias("head"),
        F.bool_and(F.is_valid_utf8(as_text)).alias("all_valid"),
        F.bool_or(F.octet_length("raw") > F.length(as_text)).alias("any_high"),
        F.bool_or(F.octet_length("raw") % 2 == 1).alias("odd_length"),
    )
    utf16 = F.col("head").startswith("FFFE")
    bom8 = F.col("head").startswith("EFBBBF")
    encoding = (
        F.when(utf16, F.lit(UTF16))
        .when(bom8 | (F.col("all_valid") & F.col("any_high")), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )
    undecodable = (utf16 & F.col("odd_length")) | (bom8 & ~F.col("all_valid"))
    return stats.select("member", encoding.alias("encoding"), undecodable.alias("undecodable"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line as text with its file's encoding; byte-order marks removed, blank lines ''.

    Fails when a file decodes under none of the encodings.
    """
    encodings = _stored(file_encodings(lines), "file_encodings")
    bad = [r["member"] for r in encodings.where("undecodable").select("member").collect()]
    if bad:
        raise UndecodableFileError(f"files decode under none of {UTF16}, {UTF8}, {LATIN1}: {', '.join(sorted(bad))}")
    raw = F.col("raw")
    text = (
        F.when(F.col("encoding") == UTF16, F.decode(raw, UTF16))
        .when(F.col("encoding") == UTF8, F.decode(raw, UTF8))
        .otherwise(F.decode(raw, LATIN1))
    )
    unmarked = F.when(
        (F.col("line_no") == 1) & (F.col("encoding") != LATIN1), F.regexp_replace(text, "^\\ufeff", "")
    ).otherwise(text)
    return lines.join(encodings.drop("undecodable"), "member").select("archive", "member", "line_no", "encoding", unmarked.alias("text"))


# Records ------------------------------------------------------------------


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _scan(decoded: DataFrame) -> DataFrame:
    """Lines with ``odd`` (an odd number of quotes) and their separators: ``outside`` quotes if none is open before, ``inside`` them."""
    text = F.col("text")
    outside = _count(F.regexp_replace(text, r'"[^"]*+(?:"|\z)', ""), ";")
    return decoded.select(
        "member", "line_no", "text", (_count(text, '"') % 2 == 1).alias("odd"), outside.alias("outside"), (_count(text, ";") - outside).alias("inside")
    )


def long_records(scanned: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of several lines: ``member``, ``first`` and ``last`` line, null if the last quote is never closed.

    In each file the lines with an odd number of quotes take turns to open and
    to close a record.  They are numbered in blocks, each after the lines in
    earlier blocks.
    """
    marks = scanned.where("odd").select("member", "line_no", F.floor((F.col("line_no") - 1) / block_lines).alias("block"))
    blocks = marks.groupBy("member", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("member").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("member", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("member", "block").orderBy("line_no"))
    numbered = marks.join(blocks, ["member", "block"]).select("member", "line_no", F.floor((place + 1) / 2).alias("pair"))
    return numbered.groupBy("member", "pair").agg(
        F.min("line_no").alias("first"), F.when(F.count(F.lit(1)) == 2, F.max("line_no")).alias("last")
    ).drop("pair")


def _with_record(scanned: DataFrame, spans: DataFrame) -> DataFrame:
    """Lines with ``record_line``, the first line of the record of several lines they belong to, and ``closed``."""
    stretch = F.floor(F.col("line_no") / STRETCH_LINES)
    closed = spans.where("last is not null").select(
        F.col("member").alias("_member"),
        "first",
        "last",
        F.explode(F.sequence(F.floor(F.col("first") / STRETCH_LINES), F.floor(F.col("last") / STRETCH_LINES))).alias("stretch"),
    )
    # At most one for each file.
    endless = spans.where("last is null").select(F.col("member").alias("_file"), F.col("first").alias("from_line"))
    near = (F.col("member") == F.col("_member")) & (stretch == F.col("stretch")) & F.col("line_no").between(F.col("first"), F.col("last"))
    after = (F.col("member") == F.col("_file")) & (F.col("line_no") >= F.col("from_line"))
    return scanned.join(closed, near, "left").join(endless, after, "left").select(
        *scanned.columns, F.coalesce("first", "from_line").alias("record_line"), F.col("from_line").isNull().alias("closed")
    )


def assemble_records(decoded: DataFrame, block_lines: int = BLOCK_LINES, most_bytes: int = MOST_RECORD_BYTES) -> DataFrame:
    """CSV records: ``member``, ``line_no`` of the first line, ``text`` and ``n_fields``.

    Blank lines outside quotes are skipped.  ``text`` is null for a record that
    is longer than ``most_bytes`` or whose last quote is never closed.
    """
    scanned = _scan(decoded)
    fields = (F.col("outside") + 1).alias("n_fields")
    spans = _stored(long_records(scanned, block_lines), "long_records")
    if spans.isEmpty():
        return scanned.where("text <> ''").select("member", "line_no", "text", fields)
    lines = _with_record(scanned, spans)
    single = lines.where("record_line is null and text <> ''").select("member", "line_no", "text", fields)
    parts = _stored(lines.where("record_line is not null").drop("odd"), "record_parts")
    record = ["member", "record_line"]
    separators = F.when(F.col("line_no") == F.col("record_line"), F.col("outside")).otherwise(F.col("inside"))
    counted = parts.groupBy(*record).agg(
        (F.sum(separators) + 1).cast("int").alias("n_fields"),
        (F.bool_and("closed") & (F.sum(F.octet_length("text") + 1) <= most_bytes)).alias("whole"),
    )
    counted = _stored(counted, "record_sizes")
    gathered = (
        parts.join(counted.where("whole"), record, "left_semi")
        .groupBy(*record)
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select(*record, F.array_join(F.col("parts.text"), "\n").alias("text"))
    )
    several = counted.join(gathered, record, "left").select("member", F.col("record_line").alias("line_no"), "text", "n_fields")
    return single.unionByName(several)


def split_fields(text: Column) -> Column:
    """Tokenise a ';'-separated record into fields: unquoted, doubled quotes undone, empty as null."""
    tokens = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def field(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.regexp_replace(F.regexp_extract(t, r'(?s)^"(.*)"$', 1), '""', '"')
        value = F.when(quoted, inner).otherwise(t)
        return F.when(value != "", value)

    return F.transform(tokens, field)


def member_widths(records: DataFrame) -> DataFrame:
    """Per file, the most common field count (ties to the larger count)."""
    counts = records.groupBy("member", "n_fields").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("member").agg(
        F.max_by("n_fields", F.struct("n", "n_fields")).alias("expected_fields")
    )


def split_by_width(records: DataFrame, width: int | None) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) records: those with the right field count and a text, and all others.

    The right count is ``width``, or each file's most common one.
    """
    if width is not None:
        checked = records.withColumn("expected_fields", F.lit(width))
    else:
        checked = records.join(_stored(member_widths(records), "file_widths"), "member")
    ok = (F.col("n_fields") == F.col("expected_fields")) & F.col("text").isNotNull()
    return checked.where(ok), checked.where(~ok)


def apply_layout(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split records and name their fields by position; positions past a record's end are null."""
    return accepted.withColumn("fields", split_fields(F.col("text"))).select(
        "member",
        "line_no",
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(columns)],
    )


def rejected_view(rejected: DataFrame) -> DataFrame:
    """Rejected records with their file, first line, field counts and raw text (see :func:`assemble_records` for nulls)."""
    return rejected.select(
        "member",
        "line_no",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.col("expected_fields").cast("int").alias("expected_fields"),
        "text",
    )


# Layout, width and encoding of each extract kind.  Without a width, each file's most common field count is
# right; without an encoding, each file's own is found out.
LAYOUTS: dict[str, tuple[Sequence[str], int | None, str | None]] = {
    "companies": (COMPANY_COLUMNS, None, LATIN1),
    "establishments": (ESTABLISHMENT_COLUMNS, len(ESTABLISHMENT_COLUMNS), None),
    "tax_regime": (TAX_REGIME_COLUMNS, len(TAX_REGIME_COLUMNS), LATIN1),
    "activities": (ACTIVITY_COLUMNS, len(ACTIVITY_COLUMNS), LATIN1),
}


def load_extract(lines: DataFrame, kind: str, require: bool = True) -> tuple[DataFrame, DataFrame]:
    """(table, rejected) for one extract kind, parsed from its files' lines.

    Fails when ``require`` is set and no file of the kind exists.  The table
    has ``member`` and ``line_no`` (the record's first line) followed by the
    kind's columns, values exactly as read.
    """
    selected = select_kind(lines, kind)
    if require and selected.isEmpty():
        raise NoMatchingFilesError(f"no extract file matches the {kind} pattern")
    columns, width, encoding = LAYOUTS[kind]
    decoded = selected.withColumn("text", F.decode("raw", encoding)) if encoding else decode_lines(selected)
    accepted, rejected = split_by_width(assemble_records(decoded), width)
    return apply_layout(accepted, columns), rejected_view(rejected)


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records of any registry extract whose field count differs from their file's most common count."""
    registry_files = lines.where(kind_of(F.col("member")).isNotNull())
    _, rejected = split_by_width(assemble_records(decode_lines(registry_files)), None)
    return rejected_view(rejected)
