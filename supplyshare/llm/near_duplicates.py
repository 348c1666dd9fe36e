"""Near-duplicate documents, by consistent weighted sampling over TF-IDF shingles.

A text is the set of its five-word shingles, each weighted by how often it
occurs in the text (on a log scale) and how few documents have it.  Improved consistent
weighted sampling draws one shingle per random seed, so that two texts draw the
same one with a probability equal to their weighted Jaccard similarity.  Texts
that agree in all draws of a band are compared exactly.

Equal texts are merged first.  Within a band's group, texts are first compared
with the group's smallest id; the groups of two bands together give further,
finer comparisons.  Links are followed to classes.  Members of a band's group
that are still in different classes are then compared with each other, in
blocks of bounded size, so every two texts that share a band are either
compared or already in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyshare.llm.bitmaps import key_bitmap, may_occur, without_ids
from supplyshare.llm.words import WordBlock, mixed, plain_words, run_hashes, stable_hashes, text_blocks
from supplyshare.operators.components import components
from supplyshare.sources.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 12, 4
# Documents per shingle are counted in so many cells; shingles share cells, evenly at any corpus size.
CELLS = 2**18
# A shingle in less than one document out of so many has full weight.
COMMON = 8
# Members of a group that are compared with each other at once: about so many, or so many bytes of text, on each side.
BLOCK_TEXTS, BLOCK_BYTES = 100, 2**21
# Texts of one step of a task; the arrays for their shingles take some 20 times their size.
STEP_BYTES = 4 << 20

_ELEMENT_BITS = 44
_TABLE = 2**16


def elements(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and number of occurrences, for each distinct shingle of each text, ordered by text.

    A text of fewer words is one shingle; one without words has none.
    """
    block = WordBlock(texts, plain_words)
    hashes = stable_hashes(block)
    owner = block.text_numbers()
    runs = run_hashes(hashes, SHINGLE_WORDS)
    inside = np.flatnonzero(owner[: len(runs)] == owner[SHINGLE_WORDS - 1 :]) if len(runs) else np.empty(0, np.int64)
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE_WORDS))
    whole = [run_hashes(hashes[block.starts[k] : block.ends[k]], int(block.counts[k]))[0] for k in short]
    texts_of = np.concatenate([owner[inside], short]).astype(np.uint64)
    keys = np.concatenate([runs[inside], np.array(whole, np.uint64)]) >> np.uint64(64 - _ELEMENT_BITS)
    keys |= texts_of << np.uint64(_ELEMENT_BITS)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    often = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_ELEMENT_BITS)).astype(np.int64), keys & np.uint64(2**_ELEMENT_BITS - 1), often


def _frequency(often: np.ndarray) -> np.ndarray:
    return 1 + np.log(often)


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Weight of the shingles in each cell, from the documents that have them, over the whole corpus.

    Tasks count into arrays of fixed size, which are added up in a tree, so no
    task or driver ever holds more than a few of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for _, texts in text_blocks(batches, block_bytes=STEP_BYTES):
            total[:CELLS] += np.bincount((elements(texts)[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
            total[CELLS] += len(texts)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    counts = stored(documents.select("text").mapInArrow(count, "counts binary"), "shingle-counts")
    rows = counts.count()
    while rows > 1:
        rows = -(-rows // 32)
        counts = counts.repartition(rows).mapInArrow(add, "counts binary")
    found = counts.agg(F.max("counts").alias("counts")).first()["counts"]
    total = np.frombuffer(found, np.int64) if found else np.ones(CELLS + 1, np.int64)
    rarity = np.log1p(total[CELLS] / np.maximum(1, total[:CELLS])) / np.log1p(COMMON)
    return np.minimum(1, rarity).astype(np.float32)


def _draws(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One drawn shingle (with its weight level) per text and seed; ``first`` is where each text's shingles start."""
    random = np.random.default_rng(1)
    # Each shingle takes its random numbers from these tables, at a place that depends on shingle and seed.
    step = random.gamma(2, 1, _TABLE).astype(np.float32)
    shift = random.random(_TABLE, np.float32)
    log_height = np.log(random.gamma(2, 1, _TABLE)).astype(np.float32)
    inverse = 1 / step
    log_weights = np.log(weights)
    spread = mixed(shingles)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(shingles))))
    drawn = np.empty((BANDS * DRAWS, len(first)), np.uint64)
    for seed in range(BANDS * DRAWS):
        place = ((spread * np.uint64(2 * int(random.integers(2**62)) + 1)) >> np.uint64(48)).astype(np.int32)
        level = np.floor(log_weights * inverse[place] + shift[place])
        value = log_height[place] - step[place] * (level - shift[place] + 1)
        lowest = np.flatnonzero(value == np.minimum.reduceat(value, first)[owner])
        # Of equal values, which shingles at the same place have, the smallest shingle counts.
        marks = np.full(len(first), 2**64 - 1, np.uint64)
        np.minimum.at(marks, owner[lowest], mixed(shingles[lowest] ^ (level[lowest].astype(np.int64).astype(np.uint64) << np.uint64(46))))
        drawn[seed] = marks
    return drawn


def _signatures(cells: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=STEP_BYTES):
            owner, shingles, often = elements(texts)
            bands: list = [[] for _ in texts]
            if len(owner):
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                drawn = _draws(shingles, cells[(shingles % np.uint64(CELLS)).astype(np.int64)] * _frequency(often).astype(np.float32), first)
                keys = []
                for band in range(BANDS):
                    rows = drawn[band * DRAWS : (band + 1) * DRAWS]
                    keys.append(run_hashes(np.concatenate([np.full((1, rows.shape[1]), band, np.uint64), rows]), DRAWS + 1)[0])
                for text, row in zip(owner[first], np.stack(keys, axis=1).view(np.int64), strict=True):
                    bands[text] = row
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("same"), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "same", "bands"])

    return run


def weighted_jaccard(left: list[bytes], right: list[bytes], cells: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at the same places of two lists."""
    count = len(left)
    owner, shingles, often = elements([*left, *right])
    weights = cells[(shingles % np.uint64(CELLS)).astype(np.int64)].astype(np.float64) * _frequency(often)
    totals = np.bincount(owner, weights, 2 * count)
    keys = ((owner % max(1, count)).astype(np.uint64) << np.uint64(_ELEMENT_BITS)) | shingles
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    shared = np.flatnonzero(keys[1:] == keys[:-1])
    common = np.bincount((keys[shared] >> np.uint64(_ELEMENT_BITS)).astype(np.int64), np.minimum(weights[shared], weights[shared + 1]), count)
    return common / np.maximum(totals[:count] + totals[count:] - common, 1e-9)


def _similar(cells: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                left, right = ([t.encode() for t in part.column(name).to_pylist()] for name in ("text_a", "text_b"))
                near = pa.array(weighted_jaccard(left, right, cells) >= SIMILARITY)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(near)

    return run


def _similar_in_block(weights_of: np.ndarray):
    """A group function: the links between the texts of a block that are in different classes.

    Texts of one side of the block meet in another block, unless the block has
    only one.  Two texts that share several bands are compared in the first.
    """

    def run(block: pa.Table) -> pa.Table:
        ids, sides, roots = (block.column(name).to_numpy() for name in ("id", "side", "root"))
        bands = np.array(block.column("bands").to_pylist(), np.int64)
        band = block.column("band")[0].as_py()
        owner, shingles, often = elements([t.encode() for t in block.column("text").to_pylist()])
        weights = weights_of[(shingles % np.uint64(CELLS)).astype(np.int64)].astype(np.float64) * _frequency(often)
        _, places = np.unique(shingles, return_inverse=True)
        totals = np.bincount(owner, weights, len(ids))
        edges = np.searchsorted(owner, np.arange(len(ids) + 1))
        own = np.zeros(len(shingles))
        one_side = (sides == sides[0]).all()
        left, right = [], []
        for k in range(len(ids) - 1):
            wanted = (roots[k + 1 :] != roots[k]) & (one_side | (sides[k + 1 :] != sides[k]))
            wanted &= ~(bands[k + 1 :, :band] == bands[k, :band]).any(axis=1)
            if not wanted.any():
                continue
            mine = slice(edges[k], edges[k + 1])
            own[places[mine]] = weights[mine]
            rest = slice(edges[k + 1], None)
            common = np.bincount(owner[rest], np.minimum(own[places[rest]], weights[rest]), len(ids))[k + 1 :]
            own[places[mine]] = 0
            near = np.flatnonzero(wanted & (common >= SIMILARITY * np.maximum(totals[k] + totals[k + 1 :] - common, 1e-9)))
            left.append(np.full(len(near), ids[k]))
            right.append(ids[k + 1 + near])
        none = [ids[:0]]
        return pa.table({"a": np.concatenate(left or none), "b": np.concatenate(right or none)})

    return run


def _links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links between members of a band's group that ``roots`` has in different classes.

    The largest class of a group isn't compared with itself: its members only
    meet the others.  Every two parts of a group that have to meet form a block.
    """
    sizes = texts.select(F.col("doc_id").alias("id"), "size")
    placed = stored(
        members.join(sizes, "id").join(roots, F.col("id") == F.col("node"), "left").select("key", "band", "id", "size", F.coalesce("root", "id").alias("root")),
        "group-members",
    )
    classes = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    groups = classes.groupBy("key").agg(
        F.max(F.struct("n", "root", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")
    )

    def parts(count: Column, size: Column) -> Column:
        return F.ceil(F.greatest(count / BLOCK_TEXTS, size / BLOCK_BYTES)).cast("int")

    apart = stored(
        groups.where("main.n < n").select(
            "key",
            F.col("main.root").alias("main"),
            parts(F.col("main.n"), F.col("main.size")).alias("main_parts"),
            parts(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("parts"),
        ),
        "groups-apart",
    )
    in_main = F.col("root") == F.col("main")
    part = F.pmod(F.xxhash64("id"), F.when(in_main, F.col("main_parts")).otherwise(F.col("parts"))).cast("int")
    sided = placed.join(apart, "key").withColumn("part", part).withColumn("side", F.when(in_main, -1).otherwise(F.col("part")))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    with_main = F.transform(F.sequence(F.lit(0), F.col("main_parts") - 1), lambda k: F.struct(k.alias("row"), F.col("part").alias("column")))
    with_others = F.transform(
        every, lambda k: F.struct((F.col("main_parts") + F.least(k, F.col("part"))).alias("row"), F.greatest(k, F.col("part")).alias("column"))
    )
    of_main = F.transform(every, lambda k: F.struct(F.col("part").alias("row"), k.alias("column")))
    blocks = F.when(in_main, of_main).otherwise(F.concat(with_main, with_others))
    chosen = stored(sided.select("key", "band", "id", "root", "side", blocks.alias("blocks")), "blocks")
    full = chosen.join(texts.select(F.col("doc_id").alias("id"), "text", "bands"), "id").withColumn("block", F.explode("blocks")).drop("blocks")
    kind = members.schema["id"].dataType.simpleString()
    return full.groupBy("key", "block").applyInArrow(_similar_in_block(weights), f"a {kind}, b {kind}")


def _in_pairs(cells: np.ndarray):
    """A task function: only the texts that may be in a pair, so that the others needn't be shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = pa.array(may_occur(cells, batch.column("key").to_numpy()))
            yield batch.select(["doc_id", "text"]).filter(likely)

    return run


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The class of each document: ``doc_id`` and ``class_id``, the smallest id among its near duplicates.

    Equal texts, the empty one included, are in one class.  A null text is in
    a class of its own.  Texts are near duplicates from a weighted similarity
    of 0.8; classes also join texts that are linked through others.  Needs
    integer ids, and leaves out null ones; rows that repeat an id count as one document.
    Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.where("doc_id is not null")
    weights = shingle_weights(documents)
    same = F.coalesce(F.sha2("text", 256), F.concat(F.lit("null "), F.col("doc_id").cast("string")))
    signed = stored(
        documents.select("doc_id", "text", same.alias("same")).mapInArrow(_signatures(weights), f"doc_id {kind}, same string, bands array<bigint>"), "signatures"
    )
    # Joins of stored tables can split a text or band that much of the corpus shares; joins of aggregates can't.
    distinct = stored(signed.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-texts")
    both = F.transform("bands", lambda key, k: F.xxhash64(key, F.element_at("bands", (k + 1) % BANDS + 1)))
    grouped = distinct.where(F.size("bands") > 0).select("id", F.posexplode(F.concat("bands", both)).alias("band", "key"))
    spans = grouped.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("_last"), F.count(F.lit(1)).alias("n"))
    leaders = stored(spans.where("a < _last").drop("_last"), "band-leaders")
    members = stored(grouped.join(leaders, "key").where("id > a"), "band-members")
    pairs = stored(members.select("a", F.col("id").alias("b")).distinct(), "candidates")
    cells = key_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("key")), "key")
    texts = (
        documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
        .mapInArrow(_in_pairs(cells), f"doc_id {kind}, text string")
        .dropDuplicates(["doc_id"])
        .join(distinct.select(F.col("id").alias("doc_id"), "bands"), "doc_id")
        .withColumn("size", F.octet_length("text"))
    )
    texts = stored(texts, "candidate-texts")
    compared = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    links = stored(compared.select("a", "b", "text_a", "text_b").mapInArrow(_similar(weights), f"a {kind}, b {kind}"), "links")
    roots = components(links)
    # In a group of two, and with the smallest id of any group, every comparison has been made.
    further = stored(_links_between_classes(members.where((F.col("n") > 2) & (F.col("band") < BANDS)), roots, texts, weights), "further-links")
    if not further.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(further))
    classes = distinct.select("same", "id").join(roots, F.col("id") == F.col("node"), "left").select("same", F.coalesce("root", "id").alias("class_id"))
    return signed.select("doc_id", "same").join(stored(classes, "text-classes"), "same").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without the near duplicates of a smaller id, with all their columns."""
    later = near_duplicates(documents).where("doc_id <> class_id").select("doc_id")
    return without_ids(documents, later)
