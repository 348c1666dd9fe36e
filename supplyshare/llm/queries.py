"""Queries over a folder of corpus tables: ``query(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyshare.llm import chunk_reuse, decontamination, languages, line_duplicates, lm_scores, near_duplicates, phrases, quality, sharding, token_store, toxicity
from supplyshare.llm.samples import fold
from supplyshare.session import scratch_path

SHARDS = 24


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document when the corpus is cut into shards of equal mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that occurs more than once in the corpus, give or take a few edits."""
    return line_duplicates.repeated_lines(_table(spark, base_dir, "documents"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as compressed token blocks and report each document as read back from them."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, base_dir, "documents"), path, _tokenizer())
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = chunk_reuse.encode_decode(_table(spark, base_dir, "documents"), _tokenizer())
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of the ids."""
    held_out = fold("doc_id", 7) == 2
    found = lm_scores.language_model_scores(_table(spark, base_dir, "documents"), ~held_out, _tokenizer())
    return found.withColumn("held_out", held_out)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts, classifier probability and verdict for every document."""
    documents = _table(spark, base_dir, "documents")
    return quality.judge(documents, quality.fit_on(documents, _table(spark, base_dir, "labels")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    documents = _table(spark, base_dir, "documents")
    model = toxicity.fit_on(documents, _table(spark, base_dir, "labels").where(fold("doc_id", 5) != 0))
    scored = toxicity.toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of every document, learned from the ``lang`` of four fifths of the ids."""
    documents = _table(spark, base_dir, "documents")
    found = languages.identify(documents, languages.fit_on(documents.where(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "lang_shares")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, base_dir, "documents"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that a classifier trained on all labelled ones doesn't find toxic."""
    model = toxicity.fit_on(docs, _table(spark, base_dir, "labels"))
    return toxicity.toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < 0.5).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with repeated lines kept at their first occurrence only."""
    return line_duplicates.without_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that repeat no passage of a benchmark item."""
    return decontamination.decontaminate(docs, _table(spark, base_dir, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return chunk_reuse.with_ids(docs, _tokenizer())
