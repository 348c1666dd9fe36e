"""Frequent phrases and collocations of each language, mined by Rabin-Karp fingerprints.

Texts are split into words once, and stored as word numbers with the hashes of
the distinct words of each block of texts.  Prefix polynomials over these hashes
give the fingerprint of every run of words with two lookups.  The stored blocks
are then read once for each length but the first:

* Fingerprints of single words and word pairs are counted, then those of longer
  phrases.  A phrase can only be frequent if the shorter ones in it are, so the
  frequent ones so far, as a bitmap, rule out nearly all others before anything
  is shuffled.
* The last pass counts the longest phrases, and again all that are frequent,
  with a place where each occurs.  Only there are phrases read from the texts.

Tasks merge equal fingerprints before they are shuffled, and shuffle them as
arrays, each for one part of the range of fingerprints.

Two phrases with one fingerprint would be counted together.  Each fingerprint
therefore carries the smallest and the largest value of a second, independent
hash of its occurrences; if they differ, the phrases behind it are counted
again by their words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.llm.words import WordBlock, mixed, text_blocks, word_hashes
from supplyshare.sources.storage import stored

LONGEST = 4
UNKNOWN_LANGUAGE = "und"

# Texts of one step of a task; the arrays for a block take some 30 times its size.
BLOCK_BYTES = 1 << 20

# Equal fingerprints are merged whenever a task has gathered so many.
GATHERED = 1 << 21
# Fingerprints are added up in so many parts of their range.
PARTS = 4096

# The bitmap has 16 bits for each key, up to 128 MB.  A fuller one rules out less; results stay the same.
BITS_PER_KEY = 16
MOST_BITS = 2**30

# Bytes that are no part of UTF-8 mark the ends of pieces; phrases never cross them.
_END = b"\xff"
_TO_PIECES = bytes(255 if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256)).lower()

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def piece_words(text: bytes) -> list[bytes]:
    """Words in lower case (as far as ASCII goes), with an end mark after each piece."""
    return [*text.translate(_TO_PIECES).replace(_END, b" \xff ").split(), _END]


def _numbers(block: WordBlock) -> dict[str, np.ndarray]:
    """A block of texts without its words: their numbers, and two hashes of each distinct one."""
    return {
        "codes": block.codes,
        "counts": block.counts,
        "ends": np.array([w == _END for w in block.words], bool),
        "hashes": word_hashes(block.words),
        "seconds": np.fromiter(map(zlib.crc32, block.words), np.uint32, len(block.words)),
    }


class Fingerprints:
    """Fingerprints of all runs of words in a block of texts; ``seeds`` keep the languages apart."""

    def __init__(self, numbers: dict[str, np.ndarray], seeds: np.ndarray, bits: int):
        self.numbers, counts = numbers, numbers["counts"]
        self.ends = np.append(0, np.cumsum(numbers["ends"][numbers["codes"]]))
        self.starts_of_texts = np.cumsum(counts) - counts
        self.seeds = np.repeat(seeds.view(np.uint64), counts)
        self.mask = np.uint64(2**bits - 1)
        self.prefixes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def text_numbers(self) -> np.ndarray:
        """For each word occurrence, the position of its text in the block."""
        return np.repeat(np.arange(len(self.numbers["counts"])), self.numbers["counts"])

    @staticmethod
    def _prefixes(hashes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of ``hash * base**place`` before each place, and the inverse powers, modulo 2**64."""
        powers, inverse = (np.append(np.uint64(1), np.full(len(hashes), b, np.uint64).cumprod()) for b in (base, pow(base, -1, 2**64)))
        return np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64)), inverse

    def starts(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words starts at each place."""
        count = max(0, len(self.ends) - length)
        return self.ends[length:] == self.ends[:count]

    def hashes(self, length: int, places: np.ndarray, which: int = 0) -> np.ndarray:
        """Fingerprints (``which=0``) or second hashes of the phrases that start at ``places``."""
        if which not in self.prefixes:
            hashes = mixed(self.numbers["seconds"]) if which else self.numbers["hashes"]
            self.prefixes[which] = self._prefixes(hashes[self.numbers["codes"]], _BASES[which])
        prefix, inverse = self.prefixes[which]
        found = mixed((prefix[places + length] - prefix[places]) * inverse[places] + self.seeds[places] + np.uint64(length))
        return (found if which else found & self.mask).view(np.int64)


def _phrase(block: WordBlock, place: int, length: int) -> str:
    return b" ".join([block.words[c] for c in block.codes[place : place + length]]).decode()


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, WordBlock, Fingerprints]]:
    for batch, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
        block = WordBlock(texts, piece_words)
        yield batch, block, Fingerprints(_numbers(block), batch.column("seed").to_numpy(), bits)


_CODED = {"codes": np.int32, "counts": np.int64, "ends": bool, "hashes": np.uint64, "seconds": np.uint32, "seeds": np.int64, "text_keys": np.int64}


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of texts, with the arrays that fingerprints are made from.

    They are compressed, as Spark hands all rows of a file to a task at once.
    """
    for batch, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
        arrays = _numbers(WordBlock(texts, piece_words)) | {"seeds": batch.column("seed").to_numpy(), "text_keys": batch.column("text_key").to_numpy()}
        yield pa.RecordBatch.from_arrays([pa.array([_packed(arrays[name])], pa.binary()) for name in _CODED], names=list(_CODED))


def _packed(values: np.ndarray) -> bytes:
    with pa.CompressedOutputStream(out := pa.BufferOutputStream(), "zstd") as stream:
        stream.write(np.ascontiguousarray(values))
    return out.getvalue().to_pybytes()


def _unpacked(packed: pa.Buffer, kind: type) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(packed), "zstd") as stream:
        return np.frombuffer(stream.read(), kind)


def _coded_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[np.ndarray, Fingerprints]]:
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = {name: _unpacked(batch.column(name)[row].as_buffer(), kind) for name, kind in _CODED.items()}
            yield arrays["text_keys"], Fingerprints(arrays, arrays["seeds"], bits)


# What stands beside each fingerprint, and how the values of equal ones are merged; any text and its place will do.
_MERGES = {"n": np.add.reduceat, "low": np.minimum.reduceat, "high": np.maximum.reduceat, "text_key": np.take, "place": np.take}


def _merged(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Fingerprints in order, each once, with their merged values."""
    if not len(columns[0]):
        return columns
    order = np.argsort(columns[0])
    keys = columns[0][order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [keys[first], *(merge(values[order], first) for merge, values in zip(_MERGES.values(), columns[1:], strict=False))]


def _shuffled(found: Iterable[tuple[int, list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """The fingerprints of each length (and their values) with equal ones merged, in a row for each part of their range."""
    waiting, size = defaultdict(list), 0
    for length, columns in found:
        waiting[length].append(columns)
        size += len(columns[0])
        if size >= GATHERED:
            waiting = defaultdict(list, {k: [_joined_columns(v)] for k, v in waiting.items()})
            size = sum(len(v[0][0]) for v in waiting.values())
            if size >= GATHERED // 2:
                yield from _in_parts(waiting)
                waiting, size = defaultdict(list), 0
    yield from _in_parts(waiting)


def _joined_columns(several: list[list[np.ndarray]]) -> list[np.ndarray]:
    return several[0] if len(several) == 1 else _merged([np.concatenate(c) for c in zip(*several, strict=True)])


def _in_parts(waiting: dict[int, list[list[np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    lowest = np.arange(-PARTS // 2, PARTS // 2) * (2**64 // PARTS)
    for length, several in waiting.items():
        columns = _joined_columns(several)
        bounds = np.append(np.searchsorted(columns[0], lowest), len(columns[0]))
        offsets = pa.py_buffer((bounds * 8).astype(np.int32))
        arrays = [pa.Array.from_buffers(pa.binary(), PARTS, [None, offsets, pa.py_buffer(np.ascontiguousarray(c))]) for c in columns]
        fixed = [pa.array(np.arange(PARTS, dtype=np.int32)), pa.array(np.full(PARTS, length, np.int8))]
        names = ["part", "length", "print", *list(_MERGES)[: len(columns) - 1]]
        yield pa.RecordBatch.from_arrays([*fixed, *arrays], names=names).filter(pa.array(np.diff(bounds) > 0))


def _frequent(least: int):
    """A task function: the fingerprints that occur often enough, and all of length 0, from rows in order of their part."""

    def totals(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths, names = rows.column("length").to_numpy(), rows.column_names[2:]
        for length in np.unique(lengths):
            same = rows.filter(pa.array(lengths == length))
            columns = _merged([np.frombuffer(b"".join(same.column(name).to_pylist()), np.int64) for name in names])
            often = np.flatnonzero((columns[1] >= least) | (length == 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(often), length)), *(pa.array(c[often]) for c in columns)], names=["length", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            # The last part may go on in the next batch.
            parts = rows.column("part").to_numpy()
            last = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
            yield from totals(rows.slice(0, last))
            rest = rows.slice(last)
        if rest:
            yield from totals(rest)

    return run


def _frequent_prints(coded: DataFrame, task, least: int, values: list[str]) -> DataFrame:
    """Fingerprints that ``task`` finds ``least`` times or more in all blocks together, with their merged values."""
    shuffled = coded.mapInArrow(task, ", ".join(["part int", "length tinyint", "print binary", *(f"{name} binary" for name in values)]))
    in_order = shuffled.repartition("part").sortWithinPartitions("part")
    return in_order.mapInArrow(_frequent(least), ", ".join(["length tinyint", "print long", *(f"{name} long" for name in values)]))


def _short_counts(bits: int):
    """A task function: counts of words and word pairs, and all words of each language as length 0."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for _, prints in _coded_blocks(batches, bits):
            yield 0, [*np.unique(prints.seeds[prints.starts(1)].view(np.int64), return_counts=True)]
            for length in (1, 2):
                yield length, [*np.unique(prints.hashes(length, np.flatnonzero(prints.starts(length))), return_counts=True)]

    return lambda batches: _shuffled(found(batches))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The fingerprints of a table as bits of a bitmap that is sized by their number."""
    bits = min(MOST_BITS, 2 ** max(15, (prints.count() * BITS_PER_KEY).bit_length()))
    place = F.col("print").bitwiseAND(F.lit(bits - 1))
    parts = prints.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    cells = np.zeros((bits // 2**15 + 1, 2**12), np.uint8)
    for part, found in parts.toLocalIterator():
        cells[part] = np.frombuffer(found, np.uint8)
    return cells.reshape(-1)


def _may_hold(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    # Part k covers the places from (k - 1) * 2**15 + 1 to k * 2**15; place 0 counts as part 1's first bit.
    place = keys & (len(cells) * 8 - 2**15 - 1)
    part, bit = np.where(place > 0, 1 + (place - 1) // 2**15, 0), np.where(place > 0, (place - 1) % 2**15, 0)
    return (cells[part * 2**12 + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1


def _candidate_places(prints: Fingerprints, cells: np.ndarray, counted: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the places of phrases that may be frequent; the bitmap covers lengths up to ``counted``."""
    shorter = None
    for length in range(1, longest + 1):
        likely = prints.starts(length) if shorter is None else shorter[:-1] & shorter[1:] & prints.starts(length)
        places = np.flatnonzero(likely)
        if length <= counted:
            places = places[_may_hold(cells, prints.hashes(length, places))]
            likely[:] = False
            likely[places] = True
        yield length, places
        shorter = likely


def _long_counts(cells: np.ndarray, bits: int, length: int):
    """A task function: counts of the phrases of one length whose shorter ones may all be frequent."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for _, prints in _coded_blocks(batches, bits):
            *_, (_, places) = _candidate_places(prints, cells, length - 1, length)
            yield length, [*np.unique(prints.hashes(length, places), return_counts=True)]

    return lambda batches: _shuffled(found(batches))


def _counts_with_places(cells: np.ndarray, bits: int, longest: int):
    """A task function: counts, second hashes and one place for each fingerprint."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for keys, prints in _coded_blocks(batches, bits):
            owner = prints.text_numbers()
            for length, places in _candidate_places(prints, cells, longest - 1, longest):
                second, text = prints.hashes(length, places, 1), owner[places]
                yield length, _merged([prints.hashes(length, places), np.ones(len(places), np.int64), second, second, keys[text], places - prints.starts_of_texts[text]])

    return lambda batches: _shuffled(found(batches))


def _read_phrases(bits: int):
    """A task function: the words at each place that a text is listed with, if they have the expected fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, prints in _blocks(batches, bits):
            rows = []
            for lang, start, spots in zip(batch.column("lang").to_pylist(), block.starts.tolist(), batch.column("spots").to_pylist(), strict=True):
                for spot in spots:
                    at = np.array([start + spot["place"]])
                    if at[0] + spot["length"] < len(prints.ends) and prints.hashes(spot["length"], at)[0] == spot["print"]:
                        phrase = _phrase(block, at[0], spot["length"])
                        rows.append({"lang": lang, "length": spot["length"], "phrase": phrase, "n": spot["n"], "print": spot["print"], "clash": spot["clash"]})
            yield pa.RecordBatch.from_pylist(rows, _PHRASES)

    return run


_PHRASES = pa.schema({"lang": pa.string(), "length": pa.int8(), "phrase": pa.string(), "n": pa.int64(), "print": pa.int64(), "clash": pa.bool_()})


def _spelled_out(cells: np.ndarray, bits: int, longest: int):
    """A task function: the phrases of a block behind the fingerprints in the bitmap, counted by their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, prints in _blocks(batches, bits):
            langs, owner, counts = batch.column("lang").to_pylist(), block.text_numbers(), {}
            for length in range(1, longest + 1):
                places = np.flatnonzero(prints.starts(length))
                found = prints.hashes(length, places)
                likely = _may_hold(cells, found)
                for at, key in zip(places[likely].tolist(), found[likely].tolist(), strict=True):
                    name = (langs[owner[at]], length, _phrase(block, at, length), key)
                    counts[name] = counts.get(name, 0) + 1
            rows = [{"lang": a, "length": b, "phrase": c, "n": n, "print": d, "clash": True} for (a, b, c, d), n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, _PHRASES)

    return run


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = LONGEST, print_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and the words of each language.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  The
    first table has ``lang``, ``length`` (in words), ``phrase`` (its words with
    single spaces between) and ``n``; the second ``lang`` and ``n_words``.
    Letters A to Z count as lower case, and phrases don't cross any of
    ``.,;:!?`` or a line end.  Overlapping occurrences and those in repeated rows
    all count.  A null language is ``und``; a null text has no words, and a
    language without words is not listed.  ``print_bits`` is the size of a
    fingerprint.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    texts = documents.where("text is not null").select(lang.alias("lang"), "text").select(
        "lang", "text", F.xxhash64("lang").alias("seed"), F.xxhash64("text", "lang").alias("text_key")
    )
    coded = stored(texts.select("seed", "text_key", "text").mapInArrow(_coded, ", ".join(f"{name} binary" for name in _CODED)), "coded-texts")
    known, task = None, _short_counts(print_bits)
    for length in range(2, max(longest, 3)):
        found = stored(_frequent_prints(coded, task, least, ["n"]), "phrase-counts")
        known = known.unionAll(found) if known else found
        cells = _bitmap(known.where("length > 0"))
        task = _long_counts(cells, print_bits, length + 1)

    counted = _frequent_prints(coded, _counts_with_places(cells, print_bits, longest), least, list(_MERGES)).withColumn("clash", F.col("low") != F.col("high"))
    spots = stored(counted.groupBy("text_key").agg(F.collect_list(F.struct("length", "print", "n", "clash", "place")).alias("spots")), "phrase-places")
    # A table of its own, so that Spark knows how small the keys are and need not shuffle all texts.
    keys = stored(spots.select("text_key"), "phrase-texts")
    wanted = texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    phrases = wanted.join(spots, "text_key").select("lang", "seed", "text", "spots").mapInArrow(
        _read_phrases(print_bits), "lang string, length tinyint, phrase string, n long, print long, clash boolean"
    )
    phrases = stored(phrases, "phrases")
    clashes = phrases.where("clash").select("length", "print")
    if not clashes.isEmpty():
        again = texts.select("lang", "seed", "text").mapInArrow(_spelled_out(_bitmap(clashes), print_bits, longest), phrases.schema)
        again = again.join(clashes.distinct(), ["length", "print"], "left_semi").groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
        phrases = phrases.where("not clash").select(again.columns).unionAll(again.where(F.col("n") >= least))
    words = texts.select("lang", "seed").distinct().join(known.where("length = 0").select(F.col("print").alias("seed"), F.col("n").alias("n_words")), "seed")
    return phrases.select("lang", "length", "phrase", "n"), words.select("lang", "n_words")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2_000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase of two to four words is cut in two at each place; with ``l`` and
    ``r`` occurrences of its parts and ``a`` of its own, the cut scores
    ``floor(2000000 * a / (l + r))``, a million if the parts occur only
    together.  The lowest-scoring cut counts (ties: the first).  A phrase that
    mostly occurs inside one longer phrase (at least 80 % of ``a``) is left out.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score`` for the ``top`` phrases of each language by
    score, occurrences and text.  See :func:`frequent_phrases` for what counts
    as a phrase, and for null values.
    """
    phrases, languages = frequent_phrases(documents, least)
    phrases = stored(phrases, "frequent-phrases")
    words = F.split("phrase", " ")
    long = phrases.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", words.alias("words"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")

    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    cuts = long.select("lang", "phrase", "a", "words", "length", cut).select(
        "lang", "phrase", "a", "cut", _joined(F.col("words"), 1, F.col("cut")).alias("left"), _joined(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right")
    )
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = (
        cuts.groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )

    start, size = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("start"), F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    inner = long.where("length > 2").select("lang", "a", "words", "length", size).select("*", start).where("start + size <= length + 1")
    covering = inner.groupBy("lang", _joined(F.col("words"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    whole = scored.join(covering, ["lang", "phrase"], "left").where("longer is null or 100BD * longer < 80BD * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
