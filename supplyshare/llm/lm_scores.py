"""Language-model scores of documents: a word-frequency baseline and a self-attention model.

Both learn from the training documents only.  Counts of words, subwords and
pairs of subwords cover all of them.  The attention model starts from a fit to
a few documents and then goes on with all of them, each once, in parallel: each
task trains a copy on its own documents, and the copies are averaged.

The attention model gives the class of the next subword.  Which subword of the
class it is depends on the one before: counts of pairs are mixed with the
frequencies within the class.  Pairs that make up less than a fixed share of
the corpus are left to those frequencies.

The baseline needs the count of every word of every document.  Words that make
up a fixed share of the corpus are few whatever its size, and their counts are
sent to every task.  The others are looked up by a join, in which none of them
can be a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyshare.llm import attention
from supplyshare.llm.byte_bpe import codec, expand
from supplyshare.llm.fitting import Adam
from supplyshare.llm.words import WordBlock, text_blocks
from supplyshare.sources.storage import stored

# Words that are at least one token in so many have their counts sent to every task: so many words at most.
FREQUENT = 2**20
# The attention model's first fit takes so many documents; then all follow, in ROUNDS parts.
FIRST_DOCUMENTS = 500
ROUNDS = 2
# At most so many copies of the model are trained at once.
COPIES = 4096
_PART = 1 << 16
# The frequencies within a class count as much as so many pairs.
PRIOR_PAIRS = 2.0

# The end of a text counts as a word; no word holds white space.
_END = b"\n"


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), _END]


def _keys(block: WordBlock) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, block.words), np.uint64, len(block.words)).view(np.int64)


def _subwords(block: WordBlock, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of the texts of a block, and where each text ends; the end of a text is a special token."""
    coder = codec(tokenizer)
    end = [coder.max_token_value]
    found = [coder.encode_ordinary(" " + w.decode()) if w != _END else end for w in block.words]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ids, ends = expand(block.codes, np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts)
    return ids, np.append(0, ends)[block.ends]


def _begin_words(tokenizer: str) -> np.ndarray:
    coder = codec(tokenizer)
    return np.array([coder.decode_single_token_bytes(k).startswith(b" ") for k in range(coder.n_vocab)])


def _counted(tokenizer: str):
    """A task function: occurrences of words (by hash), of subwords (by id) and of pairs of subwords in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = np.zeros(codec(tokenizer).n_vocab, np.int64)
        for _, texts in text_blocks(batches):
            block = WordBlock(texts, _words)
            yield _rows("word", _keys(block), np.bincount(block.codes, minlength=len(block.words)))
            ids, ends = _subwords(block, tokenizer)
            subwords += np.bincount(ids, minlength=len(subwords))
            yield _rows("pair", *np.unique(_pair_keys(_inputs(ids, ends)[0], ids), return_counts=True))
        seen = np.flatnonzero(subwords)
        yield _rows("subword", seen, subwords[seen])

    return run


def _rows(kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(kind, len(keys)), pa.array(keys), pa.array(counts)], names=["kind", "key", "n"])


def _pair_keys(before: np.ndarray, following: np.ndarray) -> np.ndarray:
    return before.astype(np.int64) << 32 | following


class PairCounts:
    """Probability of a subword within its class, given the subword before it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, classes: np.ndarray, within: np.ndarray):
        """``keys`` are sorted; ``within`` holds log-probabilities within the class whatever comes before."""
        self.keys, self.counts, self.classes, self.within = keys, counts.astype(np.float32), classes, within
        self.class_keys, place = np.unique(_pair_keys(keys >> 32, classes[keys & (2**32 - 1)]), return_inverse=True)
        self.class_counts = np.bincount(place, counts, len(self.class_keys)).astype(np.float32)

    def log_probabilities(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        pair = _looked_up(self.keys, self.counts, _pair_keys(before, ids))
        whole = _looked_up(self.class_keys, self.class_counts, _pair_keys(before, self.classes[ids]))
        return np.log((pair + PRIOR_PAIRS * np.exp(self.within[ids])) / (whole + PRIOR_PAIRS))


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), np.float32)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], np.float32(0))


def _inputs(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subword before each one, the end token before the first of a text; and where texts start."""
    starts = np.append(0, ends[:-1])
    before = np.roll(ids, 1)
    before[starts] = ids[-1]
    return before, starts


def _scored(model: attention.AttentionModel, pairs: PairCounts, keys: np.ndarray, counts: np.ndarray, tokenizer: str):
    """A task function: model score, token counts, and the baseline as far as frequent words go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=12 << 20):
            block = WordBlock(texts, _words)
            ids, ends = _subwords(block, tokenizer)
            before, starts = _inputs(ids, ends)
            score = model.log_probabilities(before, pairs.classes[ids], starts, ends)
            score += np.add.reduceat(pairs.log_probabilities(before, ids).astype(np.float64), starts)
            word = _keys(block)
            place = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
            frequent = keys[place] == word if len(keys) else np.zeros(len(word), bool)
            part = np.where(frequent, np.log10(counts[place] + 1.0), 0) if len(keys) else np.zeros(len(word))
            rare = ~frequent[block.codes]
            rare_ends = np.append(0, np.cumsum(rare))
            offsets = np.append(0, rare_ends[block.ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(block.counts),
                    pa.array(block.totals(frequent[block.codes])),
                    pa.array(block.totals(part[block.codes])),
                    pa.array(score / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(word[block.codes[rare]])),
                ],
                names=["doc_id", "n_tokens", "n_frequent", "frequent_score", "score", "rare"],
            )

    return run


def _trained(model: attention.AttentionModel, classes: np.ndarray, tokenizer: str):
    """A task function: the weights of a copy trained on the task's texts, times its number of windows, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy, random, seen = model.with_vector(model.vector()), np.random.default_rng(5), 0
        steps = Adam(copy.arrays(), attention.FURTHER_RATE)
        for _, texts in text_blocks(batches, block_bytes=4 << 20):
            ids, ends = _subwords(WordBlock(texts, _words), tokenizer)
            before, starts = _inputs(ids, ends)
            seen += copy.train(steps, before, classes[ids], starts, ends, random)
        if seen:
            yield _parts(copy.vector().astype(np.float64) * seen, seen)

    return run


def _parts(vector: np.ndarray, seen: int) -> pa.RecordBatch:
    parts = [vector[k : k + _PART].tobytes() for k in range(0, len(vector), _PART)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()), pa.array(parts, pa.binary())], names=["part", "seen", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rows of each part; only the sums are held in memory."""
    sums, seen = {}, {}
    for batch in batches:
        for part, n, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(values)
            seen[part] = seen.get(part, 0) + n
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int32()), pa.array(seen.values(), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["part", "seen", "sums"]
    )


def further_trained(model: attention.AttentionModel, documents: DataFrame, classes: np.ndarray, tokenizer: str) -> attention.AttentionModel:
    """The model after training on every document once; copies are averaged after each round."""
    schema = "part int, seen long, sums binary"
    place = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(ROUNDS))
    for number in range(ROUNDS):
        texts = documents.where(place == number).select("text").coalesce(COPIES)
        copies = texts.mapInArrow(_trained(model, classes, tokenizer), schema)
        found = copies.repartition("part").mapInArrow(_added, schema).toArrow().sort_by("part")
        if found.num_rows:
            model = model.with_vector(np.frombuffer(b"".join(found["sums"].to_pylist())) / found["seen"][0].as_py())
    return model


def language_model_scores(documents: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """Base-10 log-probabilities of every whole text; rows where ``training`` holds are learned from.

    Returns one row per document: ``doc_id``, ``n_tokens`` (words in lower case,
    and the end of the text), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with one added to each
    count) and ``score`` (the attention model).  A null text is an empty one:
    its end is its only token.  Other columns are ignored.  Ids must be
    distinct.  ``tokenizer`` is a byte-level BPE file that every
    executor can open.
    """
    learned = documents.where(training)
    counts = stored(
        learned.select("text").mapInArrow(_counted(tokenizer), "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts"
    )
    words = counts.where("kind = 'word'").select("key", "n")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") * FREQUENT >= tokens).toArrow().sort_by("key")
    subwords = np.zeros(codec(tokenizer).n_vocab, np.int64)
    found = counts.where("kind = 'subword'").toArrow()
    subwords[found["key"].to_numpy()] = found["n"].to_numpy()
    classes, within = attention.frequency_classes(subwords, _begin_words(tokenizer))
    total = int(subwords.sum())
    common = counts.where((F.col("kind") == "pair") & (F.col("n") * FREQUENT >= total)).select("key", "n").toArrow().sort_by("key")
    pairs = PairCounts(common["key"].to_numpy(), common["n"].to_numpy(), classes, within)
    sample = learned.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(FIRST_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")["text"].to_pylist()
    ids, ends = _subwords(WordBlock(((t or "").encode() for t in texts), _words), tokenizer)
    before, starts = _inputs(ids, ends) if len(ids) else (ids, ends)
    model = attention.fit(before, classes[ids], starts, ends, len(subwords))
    model = further_trained(model, learned, classes, tokenizer)
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(
        documents.select("doc_id", "text").mapInArrow(
            _scored(model, pairs, frequent["key"].to_numpy(), frequent["n"].to_numpy(), tokenizer),
            f"doc_id {kind}, n_tokens long, n_frequent long, frequent_score double, score double, rare array<bigint>",
        ),
        "lm-scores",
    )
    rare = (
        scored.select("doc_id", F.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    )
    missing = F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - missing).alias("base_score"),
        "score",
    )
