"""Format conversations as training text with a loss mask, by columnar byte assembly.

The template marks each turn::

    <turn>user
    How are you?</turn>

with a line feed after each ``</turn>``.  A marker inside a text gets a backslash
after its ``<`` (and one more if it has some already), so no text can pass for
the template and reading gives back every text exactly.

The lengths of all headers, texts and footers of a block of turns are known as
arrays.  Their running sum says where each piece belongs, and NumPy copies all
headers, then all texts and all footers, into one Arrow buffer.

Turns are dealt to tasks by conversation and turn, not by conversation alone, so
a conversation of any length is spread over tasks and comes out in parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

START, END = "<turn>", "</turn>\n"

# Formatted text assembled at once.  Copying takes about ten times as much memory.
BLOCK_BYTES = 8 << 20

_FORMATTED = "part long, n_turns long, formatted string, loss array<struct<start: long, length: long>>"
_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def escaped(texts: pa.Array) -> pa.Array:
    """Texts whose markers have one more backslash after the ``<``."""
    return pc.replace_substring_regex(texts, r"<(\\*/?turn>)", r"<\\\1")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn>)", r"<\1", text)


def _escaped_roles(roles: pa.Array) -> pa.Array:
    """Roles on one line: backslashes doubled, line feeds as ``\\n``, markers escaped."""
    return escaped(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the length of each."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def _place(out: np.ndarray, starts: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> None:
    """Copy the pieces of ``data`` to their places in ``out``."""
    before = np.cumsum(lengths) - lengths
    out[np.repeat(starts - before, lengths) + np.arange(len(data))] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, where each turn ends, and where each text starts and how long it is."""
    heads, head_lengths = _bytes(pc.binary_join_element_wise(START, _escaped_roles(roles), "\n", ""))
    bodies, body_lengths = _bytes(escaped(texts))
    foot = np.frombuffer(END.encode(), np.uint8)
    ends = np.cumsum(head_lengths + body_lengths + len(foot))
    buffer = pa.allocate_buffer(int(ends[-1]) if len(ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    body_starts = ends - len(foot) - body_lengths
    _place(out, body_starts - head_lengths, heads, head_lengths)
    _place(out, body_starts, bodies, body_lengths)
    _place(out, ends - len(foot), np.tile(foot, len(ends)), np.full(len(ends), len(foot)))
    return buffer, ends, body_starts, body_lengths


def _new_conversation(ids: pa.Array) -> np.ndarray:
    """Places where the id differs from the one before."""
    values = ids.to_pylist()
    return np.array([k for k, value in enumerate(values) if k == 0 or value != values[k - 1]], np.int64)


def _format(turns: pa.Table, part: int, learned: str) -> pa.RecordBatch:
    """One row for each run of turns with the same conversation id."""
    turns = turns.combine_chunks()
    ids, roles, texts = (turns.column(name).combine_chunks() for name in ("conv_id", "role", "text"))
    roles, texts = pc.fill_null(roles, ""), pc.fill_null(texts, "")
    buffer, ends, body_starts, body_lengths = assemble(roles, texts)
    first = _new_conversation(ids)
    bounds = np.append(0, ends)[np.append(first, len(ids))]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), buffer).cast(pa.string())
    counts = np.diff(np.append(first, len(ids)))
    mask = pc.equal(roles, learned).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((body_starts - np.repeat(bounds[:-1], counts))[mask]), pa.array(body_lengths[mask])], fields=list(_SPANS.value_type))
    masked = np.append(0, np.cumsum(mask))[np.append(first, len(ids))]
    loss = pa.ListArray.from_arrays(pa.array(masked, pa.int32()), spans, type=_SPANS)
    parts = pa.array(part + np.arange(len(first)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), parts, pa.array(counts), formatted, loss], names=["conv_id", "part", "n_turns", "formatted", "loss"])


def _formatter(learned: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            start = 0
            running = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            while start < batch.num_rows:
                room = BLOCK_BYTES - size + (running[start - 1] if start else 0)
                stop = max(start + 1, int(np.searchsorted(running, room, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(running[stop - 1] - (running[start - 1] if start else 0))
                start = stop
                if size < BLOCK_BYTES and start == batch.num_rows:
                    continue
                turns = pa.Table.from_batches(held)
                # The last conversation may go on in the next rows; it waits for them unless it fills a block alone.
                last = int(_new_conversation(turns.column("conv_id"))[-1])
                done = turns.slice(0, last or turns.num_rows)
                held = turns.slice(done.num_rows).to_batches()
                size = sum(pc.sum(pc.binary_length(b.column("text"))).as_py() or 0 for b in held)
                yield _format(done, part, learned)
                part += done.num_rows
        if held:
            yield _format(pa.Table.from_batches(held), part, learned)

    return run


def format_conversations(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """Training text of each conversation with the places of the texts to learn.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss``:
    the ``start`` and ``length``, in UTF-8 bytes of ``formatted``, of each text whose role
    is ``learned``.  A conversation is the texts of its parts, joined by ``part``; it has
    more than one if it is very long or if its turns were dealt to two tasks.

    A null role or text is an empty one.  Turns that are null come first; equal
    ones are ordered by role and text, and repeated rows are kept.  Rows without
    ``conv_id`` make a conversation of their own.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    dealt = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return dealt.mapInArrow(_formatter(learned), _with_id(dealt, _FORMATTED))


def _with_id(rows: DataFrame, columns: str) -> StructType:
    """A schema of the id column of ``rows`` and the given ones."""
    return StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *StructType.fromDDL(columns)])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs behind a formatted text."""
    turns = (turn.removeprefix(START).split("\n", 1) for turn in formatted.split(END)[:-1])
    return [(_unescaped_role(role), unescaped(text)) for role, text in turns]


class _Digest:
    """What the parts of one conversation add up to."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss: list[dict]) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        data = formatted.encode()
        for span in loss:
            text = unescaped(data[span["start"] : span["start"] + span["length"]].decode())
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, rows, schema = [], [], None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), *_DIGEST_FIELDS])
        for conv, formatted, loss in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss")), strict=True):
            if not ids or conv != ids[-1]:
                ids.append(conv)
                rows.append(_Digest())
            rows[-1].add(formatted, loss)
        if len(ids) > 1:
            yield _digest_batch(ids[:-1], rows[:-1], schema)
            ids, rows = ids[-1:], rows[-1:]
    if ids:
        yield _digest_batch(ids, rows, schema)


_DIGEST_FIELDS = [
    pa.field("n_turns", pa.int64()),
    pa.field("turns_sha256", pa.string()),
    pa.field("loss_chars", pa.int64()),
    pa.field("loss_sha256", pa.string()),
    pa.field("formatted_chars", pa.int64()),
]


def _digest_batch(ids: list, rows: list[_Digest], schema: pa.Schema) -> pa.RecordBatch:
    columns = [ids, *zip(*(row.row() for row in rows), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, to check it against its source.

    For each ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line feed, text and line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` (of all text to learn) and
    ``formatted_chars``; texts are unescaped, lengths in code points.  A digest runs
    through a conversation in order, so its parts pass through one task, one at a
    time.
    """
    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "formatted", "loss")
    return parts.mapInArrow(_digests, _with_id(parts, _DIGESTS))
