"""Spelling variants against brute force, on made-up words."""

import random
import re
from collections import Counter

from supplyshare.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, root string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def table(spark, texts):
    return spark.createDataFrame([(1, t, "w", 1, "r") for t in texts], SCHEMA)


def test_near_words_equal_brute_force(spark):
    pick = random.Random(3)
    words = sorted({"".join(pick.choices("abé", k=pick.randint(2, 7))) for _ in range(400)})
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {frozenset((a, b)) for a in words for b in words if a < b and edits(a, b) == 1}
    assert len(found) == len(expected) and {frozenset(r) for r in found} == expected


def test_variants_equal_brute_force(spark):
    pick = random.Random(5)
    words = ["Straßen", "straßen", "strassen", "kitchens", "ÉCOLES", "école×s", "a1b", "short", "été"]
    texts = []
    for size in (300, 50, 9, 1):  # each misspelling in turn is misspelled more rarely
        texts += [pick.choice([" ", "-", "1", "\n", "Ā", "—"]).join(pick.choices(words, k=size)) for _ in range(8)]
        words = [w[:at] + pick.choice(["", "q", w[at] + "q"]) + w[at + 1 :] for w in words for at in [pick.randrange(len(w))]]
    texts += [None, "", texts[0], "kitchens" * 2000]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if v != w and abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = {r.word: tuple(r) for r in spelling.spelling_variants(table(spark, texts)).collect()}
    assert found == {w: (w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert any(form.get(v) for v in form.values())


def test_no_words(spark):
    assert spelling.spelling_variants(table(spark, [None, "", "12 — 34", "rare word"])).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
