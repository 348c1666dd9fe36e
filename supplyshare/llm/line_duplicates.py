"""Lines that repeat across a corpus, up to a few edits, by a segment-partition join.

Two lines within ``EDITS`` edits of each other share at least one of the
``EDITS + 1`` segments that one of them is cut into, at nearly the same place.
Each distinct line is indexed by its own segments, and probes the segments of
all lines of its own length or slightly less with the substrings that could
match them.  Pairs are verified with a banded bit-parallel edit distance.

Many lines may share a segment and be nearly the same.  So that not every two of
them are compared, all lines that share a segment are first compared with one of
them.  Links make classes, and only lines that are still in different classes
are then compared further.  If few lines share the segment, every two with nearly
the same letters are compared.  If many do, as with lines of one template, each
is written with one or two characters left out or blanked, wherever other lines
agree with it around those places.  Lines within two edits have such a form in
common, and lines with a common form are compared with the shortest of them.

Short lines are nearly alike by chance, so lines under ``LEAST_CHARACTERS``
are only grouped by their exact text.  Blank lines are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.llm.bitmaps import key_bitmap, may_occur
from supplyshare.llm.line_forms import LineForms
from supplyshare.llm.words import text_blocks
from supplyshare.operators.components import components
from supplyshare.sources.storage import stored

EDITS = 2
LEAST_CHARACTERS = 40
# Lines that share a segment are compared pair by pair if they are no more than this.
FEW_LINES = 32

_hash = xxhash.xxh3_64_intdigest


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line: equal, but for later ones that may be one longer."""
    short, longer = divmod(length, edits + 1)
    sizes = [short] * (edits + 1 - longer) + [short + 1] * longer
    return [(sum(sizes[:k]), size) for k, size in enumerate(sizes)]


@lru_cache(maxsize=100_000)
def _pieces(length: int, edits: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Start, end and hash seed of the pieces of a line that index it, and of those with which it probes others."""
    own = [(start, start + size, length * (edits + 1) + k) for k, (start, size) in enumerate(_segments(length, edits))]
    probes = []
    for shorter in range(edits + 1):
        for k, (start, size) in enumerate(_segments(length - shorter, edits)):
            # Edits before the segment move it by at most k places; edits after it must make up the difference in length.
            low = max(start - k, start + shorter - (edits - k), 0)
            high = min(start + k, start + shorter + (edits - k), length - size)
            probes += [(at, at + size, (length - shorter) * (edits + 1) + k) for at in range(low, high + 1)]
    return own, probes


def segment_keys(line: str, edits: int = EDITS) -> tuple[list[int], list[int]]:
    """Keys under which a line is indexed, and keys with which it probes lines of its length or less."""
    own, probes = _pieces(len(line), edits)
    return [_signed(_hash(line[a:b], s)) for a, b, s in own], list({_signed(_hash(line[a:b], s)) for a, b, s in probes})


def letter_parity(line: str) -> int:
    """One bit for each of 31 groups of characters: whether the line holds an odd number of them.

    An edit changes two bits at most, so lines within ``EDITS`` edits differ in
    no more than ``2 * EDITS`` bits.
    """
    groups = np.frombuffer(line.encode("utf-32-le"), np.uint32) % np.uint32(31)
    return int(np.bitwise_xor.reduce(np.uint32(1) << groups))


def within(left: str, right: str, edits: int = EDITS) -> bool:
    """Whether two lines are at most ``edits`` insertions, deletions or replacements apart.

    Bit ``d`` of ``reach`` stands for the diagonal ``d - edits`` of the
    distance table: after each row it is set if that diagonal can be reached
    with the edits spent so far, so one row takes a few bit operations.
    """
    if abs(len(left) - len(right)) > edits:
        return False
    same = len(commonprefix([left, right]))
    left, right = left[same:][::-1], right[same:][::-1]
    same = len(commonprefix([left, right]))
    left, right = left[same:], right[same:]
    width = 2 * edits + 1
    band = (1 << width) - 1
    places: dict[str, int] = {}
    for at, character in enumerate(right):
        places[character] = places.get(character, 0) | 1 << (at + edits)
    columns = ((1 << (len(right) + 1)) - 1) << edits
    reach = [((1 << (spent + 1)) - 1) << edits & columns & band for spent in range(edits + 1)]
    for row, character in enumerate(left):
        match = places.get(character, 0) >> row & band
        inside = columns >> (row + 1) & band
        before, following = reach, []
        for spent in range(edits + 1):
            now = before[spent] & match
            if spent:
                # Replace the character, delete it, or insert one after what this row has reached with an edit less.
                now |= before[spent - 1] | before[spent - 1] >> 1 | following[spent - 1] << 1
            following.append(now & inside)
        reach = following
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(right) - len(left) + edits) & 1)


def _lines(text: bytes) -> Iterator[tuple[int, str]]:
    for number, line in enumerate(text.decode().split("\n")):
        if line and not line.isspace():
            yield number, line


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches, block_bytes=8 << 20):
        docs, numbers, lines, letters, own, probes = [], [], [], [], [], []
        known: dict[str, tuple[int, int]] = {}
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
            for number, line in _lines(text):
                if line in known:
                    # The segments of a line are written once for each block.
                    keys = (*known[line], None, None)
                else:
                    segments, others = segment_keys(line) if len(line) >= LEAST_CHARACTERS else ([], [])
                    known[line] = _signed(_hash(line)), letter_parity(line) if segments else 0
                    keys = (*known[line], segments, list(set(others).difference(segments)))
                docs.append(doc)
                numbers.append(number)
                lines.append(keys[0])
                letters.append(keys[1])
                own.append(keys[2])
                probes.append(keys[3])
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(docs, batch.schema.field("doc_id").type),
                pa.array(numbers, pa.int32()),
                pa.array(lines, pa.int64()),
                pa.array(letters, pa.int32()),
                pa.array(own, kind),
                pa.array(probes, kind),
            ],
            names=["doc_id", "line_no", "line", "letters", "own", "probes"],
        )


def _shared_segments(cells: np.ndarray):
    """A task function: a row for each key of a line, without the probes that find no line in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("own", "probes"):
                lists = batch.column(name)
                keys, rows = lists.flatten(), pc.list_parent_indices(lists)
                if name == "probes":
                    likely = pa.array(may_occur(cells, keys.to_numpy(zero_copy_only=False)))
                    keys, rows = keys.filter(likely), rows.filter(likely)
                own = pa.array(np.full(len(keys), name == "own"))
                yield pa.RecordBatch.from_arrays([batch.column("line").take(rows), batch.column("letters").take(rows), keys, own], names=["line", "letters", "key", "own"])

    return run


def _with_keys(cells: np.ndarray):
    """A task function: the rows whose key may be in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_occur(cells, batch.column("key").to_numpy())))

    return run


def _texts_of(cells: np.ndarray):
    """A task function: the distinct lines of each block whose key may be in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found = list({line for text in texts for _, line in _lines(text)})
            keys = np.array([_signed(_hash(line)) for line in found], np.int64)
            likely = np.flatnonzero(may_occur(cells, keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys[likely]), pa.array([found[k] for k in likely], pa.string())], names=["line", "text"])

    return run


def _surrounding_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [LineForms(text).choices() for text in part.column("text").to_pylist()]
            roots = np.repeat(part.column("root").to_numpy(), [len(keys) for keys, _, _ in found])
            columns = [roots, *(np.concatenate(column) for column in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["root", "key", "first", "last"])


def _form_keys(cells: np.ndarray):
    """A task function: the forms of each line, where its surroundings may be in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                texts = part.column("text").to_pylist()
                keys = [LineForms(text).forms(lambda keys: may_occur(cells, keys)) for text in texts]
                counts = [len(k) for k in keys]
                lines = np.repeat(part.column("line").to_numpy(), counts)
                lengths = np.repeat(np.array([len(t) for t in texts], np.int32), counts)
                yield pa.RecordBatch.from_arrays([pa.array(lines), pa.array(lengths), pa.array(np.concatenate(keys))], names=["line", "length", "key"])

    return run


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within(a, b) for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def _links(read: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of lines ``a`` and ``b`` that are within ``EDITS`` edits of each other."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    cells = key_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("line")), "line")
    texts = stored(read.mapInArrow(_texts_of(cells), "line bigint, text string").dropDuplicates(["line"]), "line-texts")
    compared = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return stored(compared.select("a", "b", "text_a", "text_b").mapInArrow(_verified, "a bigint, b bigint"), "line-links")


def _pairs_by_form(read: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` that link all of the ``lines`` within two edits of each other, directly or through others.

    The pairs grow with the number of lines, however many have a form in common:
    with the shortest of them, each is within two edits if it is with any.
    """
    texts = read.mapInArrow(_texts_of(key_bitmap(lines, "line")), "line bigint, text string").dropDuplicates(["line"])
    # Few lines make many forms, so they are spread over tasks by number, not by size.
    tasks = int(read.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = stored(texts.join(lines, "line").repartition(tasks), "template-lines")
    around = texts.mapInArrow(_surrounding_keys, "root bigint, key bigint, first bigint, last bigint")
    # Two lines differ in both parts that hold an edit; where all lines have the same part, none are missed.
    several = [F.min(name) != F.max(name) for name in ("root", "first", "last")]
    around = around.groupBy("key").agg((several[0] & several[1] & several[2]).alias("differ")).where("differ")
    forms = texts.mapInArrow(_form_keys(key_bitmap(around, "key")), "line bigint, length int, key bigint")
    shortest = F.min(F.struct("length", "line")).over(Window.partitionBy("key"))["line"]
    return forms.select(shortest.alias("a"), F.col("line").alias("b")).where("a <> b").distinct()


def _classes(read: DataFrame, lines: DataFrame) -> DataFrame:
    """The class (``root``) of each ``line`` that is linked to others."""
    distinct = lines.groupBy("line").agg(*(F.first(name, ignorenulls=True).alias(name) for name in ("letters", "own", "probes")))
    cells = key_bitmap(lines.select(F.explode("own").alias("key")), "key")
    keys = stored(distinct.where("size(own) > 0").mapInArrow(_shared_segments(cells), "line long, letters int, key long, own boolean"), "line-segments")
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * EDITS
    # One of the lines that have a segment stands for it; segments that only one line has link nothing.
    holder = F.when(F.col("own"), F.col("line"))
    shared = keys.groupBy("key").agg(F.min(holder).alias("a"), F.min_by("letters", holder).alias("letters_a"), F.min("line").alias("least"), F.max("line").alias("most"))
    shared = stored(shared.where("least <> most and a is not null").drop("least", "most"), "shared-segments")
    keys = stored(keys.mapInArrow(_with_keys(key_bitmap(shared, "key")), keys.schema), "line-segments")
    others = keys.select("key", F.col("line").alias("b"), F.col("letters").alias("letters_b"))
    links = _links(read, others.join(shared, "key").where(alike & (F.col("a") != F.col("b"))).select("a", "b"))
    classes = stored(components(links), "line-classes")

    now = stored(keys.join(shared.select("key"), "key", "left_semi").join(classes.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line")), "line-segments")
    groups = now.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("least <> most").select("key", (F.col("n") <= FEW_LINES).alias("few")), "open-segments")
    open_keys = stored(now.join(groups, "key"), "line-segments")
    left, right = (
        open_keys.where("few").where(side).select("key", F.col("line").alias(name), F.col("letters").alias(f"letters_{name}"), F.col("root").alias(f"root_{name}"))
        for name, side in (("a", "own"), ("b", "true"))
    )
    apart = left.join(right, "key").where(alike & (F.col("root_a") != F.col("root_b"))).select("a", "b")
    many = stored(open_keys.where("not few").select("line", "root").distinct(), "template-lines")
    if not many.isEmpty():
        apart = apart.unionAll(_pairs_by_form(read, many))
    more = _links(read, apart)
    return components(links.unionAll(more))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Every occurrence of a line that occurs again in the corpus, exactly or, if it isn't short, within ``EDITS`` edits.

    Returns ``doc_id``, ``line_no`` (from 0), ``class_id`` (the same for all
    lines linked to each other, directly or through others), ``n_lines``
    (different line texts in the class), ``first_doc_id`` and ``first_line_no``
    (the class's first occurrence by id and line) and ``repeated`` (false for
    that first one).  Blank lines don't count, and null and empty texts have no
    lines.  Rows without an id are left out.  Other columns are ignored.
    Equal lines of documents that repeat an id count as repeated only if they
    differ in line number.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.where("doc_id is not null").select("doc_id", "text")
    lines = stored(
        read.mapInArrow(_occurrences, f"doc_id {kind}, line_no int, line bigint, letters int, own array<bigint>, probes array<bigint>"), "lines"
    )
    classes = _classes(read, lines).withColumnRenamed("node", "line")
    sizes = classes.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("n_lines"))
    # Joins of stored tables can split a line or class that much of the corpus repeats; joins of aggregates can't.
    members = classes.unionAll(classes.select(F.col("root").alias("line"), "root").distinct())
    members = stored(members.join(sizes, "root").select("line", "root", "n_lines"), "line-classes")
    occurrences = stored(
        lines.select("doc_id", "line_no", "line")
        .join(members, "line", "left")
        .select("doc_id", "line_no", F.coalesce("root", "line").alias("class_id"), F.coalesce("n_lines", F.lit(1)).alias("n_lines")),
        "line-occurrences",
    )
    place = F.struct("doc_id", "line_no")
    spans = occurrences.groupBy("class_id").agg(F.min(place).alias("first"), F.max(place).alias("_last"))
    first = stored(spans.where("first <> _last").drop("_last"), "first-lines")
    return occurrences.join(first, "class_id").select(
        "doc_id",
        "line_no",
        "class_id",
        "n_lines",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        (place != F.col("first")).alias("repeated"),
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with each repeated line kept at its first occurrence only; all rows and columns stay.

    A text of nothing but repeated lines becomes empty.
    """
    gone = repeated_lines(documents).where("repeated").groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda number: F.get(lines, number))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.join(gone, "doc_id", "left").withColumn("text", text).select(documents.columns)
