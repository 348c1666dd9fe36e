"""Phrase counts and collocations against brute force, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from supplyshare.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, score double"


def table(spark, texts):
    """Texts in two languages and without one, with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(k % 5, t, ("en", "fr", None)[k % 3], 1, "p", 0.5) for k, t in enumerate(texts)], SCHEMA)


def texts():
    pick = random.Random(4)
    words = ["New", "york", "is", "é", "ËE", "a b", "x-y", " ", "aa"]
    made = [" ".join(pick.choices(words, weights=range(1, 10), k=pick.randint(0, 40))).replace(" is ", pick.choice([" is ", ", is\t", "!\n", "  is "])) for _ in range(120)]
    return [*made, *made[:9], None, "", " ", "...", "aa " * 3000, "word"]


def counts(rows):
    found = defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[k : k + size])] += 1
    return found


def collocations(rows, least, top):
    result = []
    for lang, f in counts(rows).items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in known.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q))) for q, b in known.items())
            if not inside:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        result += [(lang, k, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_brute_force(spark):
    docs = table(spark, texts())
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, phrases.collocations(docs, 5, 40).collect())) == collocations(rows, 5, 40)


@pytest.mark.parametrize("bits", [5, 12])
def test_clashing_fingerprints_are_told_apart(spark, bits):
    docs = table(spark, texts())
    expected = {(lang, " ".join(p)): n for lang, found in counts((r.text, r.lang) for r in docs.collect()).items() for p, n in found.items() if n >= 5}
    found, _ = phrases.frequent_phrases(docs, 5, print_bits=bits)
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == expected


def test_nothing_to_find(spark):
    assert phrases.collocations(table(spark, [None, "", "one two"])).count() == 0
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_fingerprints_are_merged_before_the_shuffle(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 10)
    texts = pa.RecordBatch.from_pydict({"text": ["one two three"] * 50, "seed": [1] * 50, "text_key": [2] * 50})
    coded = list(phrases._coded(iter([texts])))
    assert len(coded) == 50
    rows = [row for batch in phrases._short_counts(64)(iter(coded)) for row in batch.to_pylist()]
    found = sorted((row["length"], int.from_bytes(row["n"], "little")) for row in rows)
    assert found == [(0, 150), (1, 50), (1, 50), (1, 50), (2, 50), (2, 50)]


def test_stored_word_numbers_are_compressed():
    texts = pa.RecordBatch.from_pydict({"text": ["some words and some more words, " * 40_000, "", None], "seed": [1, 2, 3], "text_key": [4, 5, 6]})
    stored = list(phrases._coded(iter([texts])))
    assert sum(batch.nbytes for batch in stored) < 240_000
    (_, coded), *_ = phrases._coded_blocks(iter(stored), 64)
    (_, _, plain), *_ = phrases._blocks(iter([texts]), 64)
    places = np.flatnonzero(coded.starts(2))
    assert len(places) and all(np.array_equal(coded.hashes(2, places, which), plain.hashes(2, places, which)) for which in (0, 1))
