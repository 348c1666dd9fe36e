"""BPE encoding and decoding that does shared passages once.

Texts are cut into chunks where a hash of the preceding bytes says so.  The
cuts depend on the content alone, so a passage that many documents share gives
the same chunks wherever it stands, and a chunk is encoded and decoded once as
long as a task's worker process remembers it.

Encodings of two chunks may not add up to the encoding of both.  Each join is
therefore tested by encoding the words on both sides of it together; if the
ids disagree, the chunks are merged, until all joins agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from supplyshare.llm.byte_bpe import codec
from supplyshare.llm.words import mixed, text_blocks

HASHED_BYTES = 16
CUT_EVERY = 64
REMEMBERED_BYTES = 24 << 20


def cuts(text: bytes) -> np.ndarray:
    """Positions of the spaces at which ``text`` is cut: on average every ``CUT_EVERY``-th one."""
    if len(text) <= HASHED_BYTES:
        return np.empty(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8)[HASHED_BYTES:] == 32) + HASHED_BYTES
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = mixed(mixed(eight[spaces - 16]) + eight[spaces - 8])
    return spaces[hashes % np.uint64(CUT_EVERY) == 0]


class ChunkCodec:
    """Encodes and decodes texts by remembered chunks; when too much is remembered, it starts afresh."""

    def __init__(self, path: str):
        self.codec = codec(path)
        self.known: dict[bytes, tuple[np.ndarray, bytes]] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        self.size = 0

    def _ids(self, text: bytes) -> list[int]:
        return self.codec.encode(text.decode(), allowed_special="all")

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether the encodings of two neighbours add up, judged by the words next to the join."""
        sides = left[max(0, left.rfind(b" ")) :], right[: right.find(b" ", len(right) - len(right.lstrip())) % (len(right) + 1)]
        if sides not in self.joins:
            if len(self.joins) > 200_000:
                self.joins.clear()
            self.joins[sides] = self._ids(sides[0]) + self._ids(sides[1]) == self._ids(sides[0] + sides[1])
        return self.joins[sides]

    def _chunk(self, chunk: bytes) -> tuple[np.ndarray, bytes]:
        found = self.known.get(chunk)
        if found is None:
            ids = self._ids(chunk)
            found = np.array(ids, np.int32), self.codec.decode_bytes(ids)
            self.size += len(chunk)
            if self.size > REMEMBERED_BYTES:
                self.known, self.size = {}, len(chunk)
            self.known[chunk] = found
        return found

    def chunks(self, text: bytes) -> list[bytes]:
        """The chunks of ``text`` after all joins agree."""
        edges = [0, *cuts(text).tolist(), len(text)]
        done = [text[edges[0] : edges[1]]]
        for start, end in zip(edges[1:], edges[2:], strict=False):
            piece = text[start:end]
            if self._agree(done[-1], piece):
                done.append(piece)
            else:
                done[-1] += piece
        return done

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of ``text``."""
        return np.concatenate([self._chunk(c)[0] for c in self.chunks(text)])

    def round_trip(self, text: bytes) -> tuple[np.ndarray, str]:
        """The ids of ``text``, and the text that they decode to."""
        parts = [self._chunk(c) for c in self.chunks(text)]
        return np.concatenate([ids for ids, _ in parts]), b"".join([t for _, t in parts]).decode("utf-8", "replace")


def with_ids(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All rows and columns of the documents with the token ids of their texts as ``ids``; see :func:`encode_decode`."""
    kept = documents.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCodec(tokenizer)
        for batch, texts in text_blocks(batches):
            yield batch.append_column("ids", _id_lists([coder.encode(t) for t in texts]))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("ids", ArrayType(IntegerType()))]))


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))


def encode_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them: ``doc_id``, ``ids``, ``decoded``.

    A null text is an empty one, with no ids.  Strings of special tokens
    become these tokens.  Other columns are ignored; repeated rows are treated
    one by one.  ``tokenizer`` is a byte-level BPE file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCodec(tokenizer)
        for batch, texts in text_blocks(batches):
            found = [coder.round_trip(t) for t in texts]
            ids = _id_lists([ids for ids, _ in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array([t for _, t in found])], names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        run, StructType([documents.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    )
