"""Prepare a document corpus for training, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyshare.llm import queries
from supplyshare.sources.storage import stored

STAGES = [
    ("toxicity", queries.without_toxic),
    ("line dedup", queries.without_repeated_lines),
    ("near-duplicate removal", queries.without_near_duplicates),
    ("benchmark decontamination", queries.without_benchmark_passages),
    ("BPE encoding", queries.with_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
