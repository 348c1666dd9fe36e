"""Token ids of a corpus in bit-plane-shuffled, compressed blocks.

Layout under one folder, all of it Parquet, so any store that Spark reaches works:

* ``blocks``: one row per chunk of whole documents, about a million ids each.
  The ids, as little-endian unsigned 32-bit integers, are cut into blocks of
  fixed size; a block is transposed into its four byte planes (all first
  bytes, all second bytes, ...) and each plane is compressed with zstandard.
* ``index``: one row per chunk: its first and last document, and where its ids
  start in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from supplyshare.llm.byte_bpe import coded_segments, expand, segment_encoder
from supplyshare.llm.words import text_blocks

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of the ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    data = ids.astype("<u4")
    return [
        compress(plane.tobytes())
        for start in range(0, len(data), BLOCK_IDS)
        for plane in data[start : start + BLOCK_IDS].view(np.uint8).reshape(-1, 4).T
    ]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids behind :func:`pack`."""
    expand_plane = zstandard.ZstdDecompressor().decompress
    parts = [
        np.stack([np.frombuffer(expand_plane(p), np.uint8) for p in planes[k : k + 4]], axis=1).reshape(-1).view("<u4")
        for k in range(0, len(planes), 4)
    ]
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


def _encoder(tokenizer: str, end_id: int):
    def chunk(shard: int, number: int, docs: list, parts: list[np.ndarray]) -> dict:
        sizes = [len(p) for p in parts]
        return {"shard": shard, "chunk": number, "doc_ids": docs, "sizes": sizes, "n_ids": sum(sizes), "planes": pack(np.concatenate(parts))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = segment_encoder(tokenizer), TaskContext.get().partitionId(), 0
        docs, parts, size = [], [], 0
        for batch, _ in text_blocks(batches, block_bytes=8 << 20):
            kind = batch.schema.field("doc_id").type
            schema = pa.schema({"shard": pa.int32(), "chunk": pa.int32(), "doc_ids": pa.list_(kind), "sizes": pa.list_(pa.int64()), "n_ids": pa.int64(), "planes": pa.list_(pa.binary())})
            words, codes, bounds = coded_segments(batch.column("text"))
            ids, ends = expand(codes, *encoder.encode(words))
            bounds = np.append(0, ends)[bounds]
            for doc, start, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                docs.append(doc)
                parts.append(np.append(ids[start:end], np.int32(end_id)))
                size += len(parts[-1])
                if size >= CHUNK_IDS:
                    yield pa.RecordBatch.from_pylist([chunk(shard, number, docs, parts)], schema)
                    docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield pa.RecordBatch.from_pylist([chunk(shard, number, docs, parts)], schema)

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text and write its ids under ``path``, in ascending order of ``doc_id``.

    ``end_id`` follows each document.  A null text is an empty one; null ids
    come first; repeated ids stay next to each other.  Other columns are
    ignored.  ``tokenizer`` is a byte-level BPE file that every executor can open.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(
        _encoder(tokenizer, end_id), f"shard int, chunk int, doc_ids array<{kind}>, sizes array<bigint>, n_ids bigint, planes array<binary>"
    )
    chunks.write.option("compression", "none").parquet(f"{path}/blocks")
    written = documents.sparkSession.read.parquet(f"{path}/blocks").select(
        "shard", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc")
    )
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = written.join(shards, "shard").withColumn("start", F.col("_before") + F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    index.drop("_before").write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, docs, sizes, planes = (batch.column(name)[row] for name in ("start", "doc_ids", "sizes", "planes"))
            data = unpack(planes.as_py())
            sizes = sizes.values.to_numpy()
            ends = np.cumsum(sizes)
            ids = pa.array([data[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), ids], names=["doc_id", "start", "n_tokens", "ids"]
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start")
    blocks = spark.read.parquet(f"{path}/blocks").join(index, ["shard", "chunk"])
    kind = blocks.schema["doc_ids"].dataType.elementType
    fields = spark.createDataFrame([], "start long, n_tokens long, ids binary").schema.fields
    return blocks.select("start", "doc_ids", "sizes", "planes").mapInArrow(_documents, StructType([StructField("doc_id", kind), *fields]))
