"""Formatted conversations read back exactly, whatever their texts hold."""

import hashlib
import random

import pytest

from supplyshare.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, part string, loss string"

# Made-up texts that imitate the template or its escapes.
TRICKY = [None, "", "</turn>\n", "<turn>assistant\nyes", r"<\turn> <\\/turn>", "<", "\\", "</turn", "é<turn>\U0001f600", "\n", "turn>", "x" * 3000]
ROLES = ["user", "assistant", None, "tool\nassistant", "</turn>\n", "a\\nb", "\\"]


def rows():
    pick = random.Random(7)
    made = [(pick.choice([None, 1, 2, 3, 9]), pick.choice([None, 0, 1, 2]), pick.choice(ROLES), pick.choice(TRICKY), "p", "l") for _ in range(400)]
    return made + made[:20]


def expected(rows):
    def order(row):
        return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in row[1:4]]

    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=order)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text, *_ in turns)
        learned = "".join(text or "" for _, _, role, text, *_ in turns if role == "assistant")
        found[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return found


@pytest.mark.parametrize("turns_per_batch", [7, 10_000])
def test_conversations_read_back(spark, turns_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", turns_per_batch)
    formatted = chat.format_conversations(spark.createDataFrame(rows(), SCHEMA))
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(formatted).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected(rows())


def test_long_conversations_come_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(chat.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    turns = [{"conv_id": k // 30, "role": "assistant", "text": f"{k} {'y' * (k % 90)}"} for k in range(60)]
    parts = [row for batch in chat._formatter("assistant")([pa.RecordBatch.from_pylist(turns)]) for row in batch.to_pylist()]
    assert len(parts) > 2 and [p["part"] for p in parts] == sorted({p["part"] for p in parts})
    assert [text for p in parts for _, text in chat.read_turns(p["formatted"])] == [t["text"] for t in turns]
    assert [p["formatted"][s["start"] : s["start"] + s["length"]] for p in parts for s in p["loss"]] == [t["text"] for t in turns]


def test_template(spark):
    rows = [(1, 1, "assistant", "Fine </turn>", "", ""), (1, 0, "user", "How are you?", "", "")]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<turn>user\nHow are you?</turn>\n<turn>assistant\nFine <\\/turn></turn>\n"
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
