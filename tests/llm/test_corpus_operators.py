"""Corpus operators against brute force, exact round trips and held-out rows, on made-up texts built here."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyshare.llm import (
    attention,
    bitmaps,
    byte_bpe,
    chunk_reuse,
    decontamination,
    languages,
    line_duplicates,
    lm_scores,
    near_duplicates,
    quality,
    samples,
    sharding,
    token_store,
    toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, key string, score double, ids string"


def sentence(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(words))


def table(spark, texts):
    """A documents table with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, "en", "s" if k % 3 else None, "k", 0.5, "i") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "word", "\n\n", "a\u00a0 b  c<|endoftext|> d", "x" * 5000, sentence(1), sentence(1), "é " * 300]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_and_segments_miss_nothing():
    pick = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(pick.choice("ab") for _ in range(pick.randint(4, 10))) for _ in range(2))
        near = edits(a, b) <= 2
        assert line_duplicates.within(a, b, 2) == near
        if near:
            short, long = sorted((a, b), key=len)
            assert (line_duplicates.letter_parity(a) ^ line_duplicates.letter_parity(b)).bit_count() <= 4
            assert set(line_duplicates.segment_keys(short, 2)[0]) & set(line_duplicates.segment_keys(long, 2)[1])


def test_line_classes_equal_brute_force(spark):
    pick, base = random.Random(8), sentence(9, 12)
    lines = {base, sentence(10, 12)}
    for _ in range(160):
        line = list(pick.choice(sorted(lines)))
        for _ in range(pick.randint(1, 4)):
            line[pick.randrange(len(line))] = pick.choice(["", "é", "q", "zz", "\U0001f600"])
        lines.add("".join(line))
    lines = sorted(x for x in lines if len(x) >= line_duplicates.LEAST_CHARACTERS)
    root = list(range(len(lines)))
    for a, b in [(a, b) for a in root[:] for b in range(a) if edits(lines[a], lines[b]) <= 2]:
        root = [root[b] if r == root[a] else r for r in root]
    classes = {frozenset(k for k, r in enumerate(root) if r == c) for c in root}
    assert len(classes) > 5
    found = {}
    for r in line_duplicates.repeated_lines(table(spark, lines)).collect():
        found.setdefault((r.class_id, r.n_lines), set()).add(r.doc_id)
    assert {frozenset(ids) for ids in found.values()} == {c for c in classes if len(c) > 1}
    assert all(size == len(ids) for (_, size), ids in found.items())


def test_lines_of_one_template(spark, monkeypatch):
    pick, (start, end) = random.Random(5), (sentence(k, 9) for k in (11, 12))
    words = {"".join(pick.sample("abcdefghij", 10)) for _ in range(300)}
    for word in sorted(words)[:60]:
        word = list(word)
        for _ in range(2):
            word[pick.randrange(10)] = pick.choice(["", "a", "jé"])
        words.add("".join(word))
    lines = [f"{start} {word} {end}" for word in sorted(words)]
    root = list(range(len(lines)))
    for a, b in [(a, b) for a in root[:] for b in range(a) if line_duplicates.within(lines[a], lines[b])]:
        root = [root[b] if r == root[a] else r for r in root]
    classes = {frozenset(k for k, r in enumerate(root) if r == c) for c in root}
    compared, links = [], line_duplicates._links
    monkeypatch.setattr(line_duplicates, "_links", lambda read, pairs: compared.append(pairs.distinct().count()) or links(read, pairs))
    found = {}
    for r in line_duplicates.repeated_lines(table(spark, lines)).collect():
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert {frozenset(ids) for ids in found.values()} == {c for c in classes if len(c) > 1}
    # There are some 60,000 pairs of lines.
    assert len(found) > 20 and sum(compared) < 10 * len(lines)


def test_leaving_out_ids_joins_only_those_texts(spark, empty):
    documents = table(spark, [f"text {k}" for k in range(2000)]).unionAll(table(spark, [None]).withColumn("doc_id", F.lit(None).cast("long")))
    gone = documents.where("doc_id % 100 = 7").select("doc_id")
    kept = bitmaps.without_ids(documents, gone)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [k for k in range(2000) if k % 100 != 7]
    assert kept.where("doc_id is null").count() == 1
    assert bitmaps.without_ids(documents, empty).count() == 2001 and bitmaps.without_ids(empty, gone).count() == 0


def test_repeated_lines(spark, empty):
    line = sentence(3, 12)
    texts = [f"{sentence(4)}\n{line}", f"{line[:20]}Z{line[21:]}\n{sentence(5)}", line, *ODD]
    found = {(r.doc_id, r.line_no): r for r in line_duplicates.repeated_lines(table(spark, texts)).collect()}
    assert set(found) == {(0, 1), (1, 0), (2, 0), (10, 0), (11, 0)}
    assert [k for k, r in found.items() if not r.repeated] in ([(0, 1), (10, 0)], [(10, 0), (0, 1)])
    kept = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(table(spark, texts)).collect()}
    assert len(kept) == len(texts) and kept[1] == sentence(5) and kept[2] == "" and kept[0] == texts[0]
    assert line_duplicates.without_repeated_lines(empty).count() == 0


def test_short_lines_repeat_exactly(spark):
    texts = [f"Share this\n\n{sentence(4)}", f"{sentence(5)}\n\nShare this", "Share thus"]
    found = {(r.doc_id, r.line_no): r.repeated for r in line_duplicates.repeated_lines(table(spark, texts)).collect()}
    assert found == {(0, 0): False, (1, 2): True}


def test_near_duplicates(spark, empty):
    text = sentence(6, 200)
    texts = [text, text.replace(text.split()[100], "other"), text.upper(), sentence(7, 200), *ODD]
    found = dict(near_duplicates.near_duplicates(table(spark, texts)).collect())
    assert [found[k] for k in range(4)] == [0, 0, 0, 3]
    assert found[11] == found[12] == 11 and found[4] == 4 and found[5] == 5
    assert near_duplicates.one_of_each(table(spark, texts)).count() == len(texts) - 3
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_within_a_template(spark):
    pick = random.Random(12)
    template = sentence(10, 200).split()

    def changed(words, count):
        words = list(words)
        for at in pick.sample(range(5, 195, 5), count):
            words[at] = f"w{pick.randrange(10**9)}"
        return words

    # Texts of a pair are about 0.81 alike, those of different pairs about 0.6; short texts keep the template rare.
    texts = []
    for _ in range(80):
        shared = changed(template, 3)
        texts += [" ".join(changed(shared, 2)), " ".join(changed(shared, 2))]
    found = dict(near_duplicates.near_duplicates(table(spark, texts + [sentence(k, 6) for k in range(100, 1300)])).collect())
    assert [found[k] for k in range(160)] == [k - k % 2 for k in range(160)]


def test_shingles_are_made_of_a_few_megabytes_at_a_time(monkeypatch):
    sizes = []

    def elements(texts):
        sizes.append(sum(map(len, texts)))
        return (np.empty(0, np.int64),) * 3

    monkeypatch.setattr(near_duplicates, "elements", elements)
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": ["a" * 2**20] * 12, "same": ["a"] * 12})
    found = list(near_duplicates._signatures(np.ones(near_duplicates.CELLS, np.float32))(iter([texts])))
    assert sum(batch.num_rows for batch in found) == 12
    assert sum(sizes) == 12 * 2**20 and max(sizes) <= 4 * 2**20


def test_contamination(spark, empty):
    item = sentence(8, 15)
    items = spark.createDataFrame([(1, item), (2, "Just three words"), (3, None), (4, "")], "item_id int, text string")
    texts = [f"{sentence(9)} {item.upper()}, x", "so: just, three WORDS.", " ".join(item.split()[:9]), *ODD]
    found = {r.doc_id: r for r in decontamination.contamination(table(spark, texts), items).collect()}
    assert (found[0].n_hit, found[0].item_ids) == (15, ["1"]) and (found[1].n_hit, found[1].item_ids) == (3, ["2"])
    assert all(found[k].n_hit == 0 for k in range(2, len(texts))) and len(found) == len(texts)
    assert decontamination.decontaminate(table(spark, texts), items).count() == len(texts) - 2
    assert decontamination.contamination(empty, items).count() == 0


def test_shards_hold_the_mixture(spark, empty):
    rows = sharding.interleave(table(spark, [str(k) for k in range(1000)]), 7).toPandas()
    assert rows.groupby("shard").size().agg(["min", "max"]).tolist() == [142, 143]
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    mixture = rows.groupby("shard").source.apply(lambda s: s.isna().sum())
    assert mixture.max() - mixture.min() <= 2
    assert sharding.interleave(empty, 7).count() == 0


def test_coded_segments_encode_like_the_library():
    # made-up texts with all kinds of white space
    pick = random.Random(5)
    signs = ["a", "Be", "é", "1", ".", "'s", " ", " ", " ", "\n", "\n", "\t", "\r", "\u00a0", "\u2028", "\x00", "\x1c", "<|endoftext|>"]
    texts = [None, *("".join(pick.choices(signs[: pick.choice([10, len(signs)])], k=pick.randint(0, 30))) for _ in range(3000))]
    words, codes, bounds = byte_bpe.coded_segments(pa.array(texts))
    ids, ends = byte_bpe.expand(codes, *byte_bpe.segment_encoder(TOKENIZER).encode(words))
    bounds = np.append(0, ends)[bounds]
    library = Tokenizer.from_file(TOKENIZER)
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[start:end].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_tokens_come_back_from_files(spark, tmp_path):
    library = Tokenizer.from_file(TOKENIZER)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    token_store.write_tokens(table(spark, ODD), f"{tmp_path}/tokens", TOKENIZER)
    rows = token_store.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*ids, 0] for ids in expected]
    assert [r.start for r in rows] == [sum(len(x) + 1 for x in expected[:k]) for k in range(len(ODD))]
    coded = chunk_reuse.encode_decode(table(spark, ODD), TOKENIZER).orderBy("doc_id").collect()
    assert [r.ids for r in coded] == expected and [r.decoded for r in coded] == [t or "" for t in ODD]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 70_000)
    assert (token_store.unpack(token_store.pack(ids)) == ids).all()


def test_trained_models_on_held_out_rows(spark):
    # made-up insults: any word that starts with "zzqq" is toxic; lines of "###" are bad quality
    def text(k):
        return " ".join(f"zzqq{w}" if k % 2 and n % 10 == 0 else w for n, w in enumerate(sentence(k).split()))

    texts = [text(k).encode() for k in range(2000)]
    model = toxicity.fit(texts[300:], [k % 2 for k in range(300, 2000)])
    assert np.mean((model.score(texts[:300]) >= 0.5) == (np.arange(300) % 2 == 1)) > 0.9
    junk = [t.replace(b" ", b"### ") if k % 2 else t for k, t in enumerate(texts)]
    judge = quality.fit(junk[:300], [1 - k % 2 for k in range(300)])
    rows = {r.doc_id: r for r in quality.judge(table(spark, [junk[301].decode(), junk[302].decode(), *ODD]), judge).collect()}
    assert (rows[0].kept, rows[1].kept, rows[2].kept, rows[2].n_words) == (False, True, False, 0)
    assert toxicity.toxicity(table(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_rare_toxic_texts_are_learned(spark):
    # made-up insults: one text in 200 has the word "zzqqab"
    texts = [" ".join([*sentence(k).split(), "zzqqab"] if k % 200 == 0 else sentence(k).split()) for k in range(4000)]
    labels = [int(k % 200 == 0) for k in range(4000)]
    scores = toxicity.fit([t.encode() for t in texts[1000:]], labels[1000:]).score([t.encode() for t in texts[:1000]])
    assert scores[::200].min() > np.delete(scores, np.s_[::200]).max()
    labelled = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    _, found, shift = samples.texts_per_label(table(spark, texts), labelled, "toxic", 30)
    assert (len(found), sum(found)) == (30, 15) and np.isclose(shift, np.log(20 / 3980))


def test_languages(spark):
    # made-up languages with letters of their own
    def text(letters, k):
        return sentence(k).translate(str.maketrans("abcdefghij", letters))

    one, two = "abcdefghij", "klmnopqrst"
    model = languages.fit([text(x, k).encode() for k in range(20) for x in (one, two)], ["one", "two"] * 20)
    texts = [text(one, 50), text(two, 51), f"{text(one, 52)} {text(one, 54)} {text(two, 53)}", None, "123 !", "—"]
    rows = languages.identify(table(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["one", "two", "one", "und", "und", "und"]
    assert 0.55 < rows[2].score < 0.8 and set(rows[2].lang_shares) == {"one", "two"}


def test_word_frequency_baseline(spark):
    texts = [*ODD, "Common common rare", "common unseen"]
    training = lm_scores.F.col("doc_id") != len(texts) - 1
    rows = lm_scores.language_model_scores(table(spark, texts), training, TOKENIZER).orderBy("doc_id").collect()
    counts = {}
    split = [[*(t or "").lower().encode().split(), b"end"] for t in texts]
    for words in split[:-1]:
        for w in words:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for row, words in zip(rows, split, strict=True):
        expected = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(expected) and row.n_known == sum(w in counts for w in words)
        assert row.score < 0 and row.train_tokens == total


def test_attention_trains_on_every_document(spark):
    # Each text is a letter of its own, so only training on that text changes the letter's weights.
    letters = [chr(k) for k in range(ord("a"), ord("z") + 1)]
    codes, ends = lm_scores._subwords(lm_scores.WordBlock([x.encode() for x in letters], lm_scores._words), TOKENIZER)
    subwords = lm_scores.codec(TOKENIZER).n_vocab
    classes = (np.arange(subwords) % attention.CLASSES).astype(np.int32)
    model = attention.fit(codes[:0], codes[:0], ends[:0], ends[:0], subwords)
    after = lm_scores.further_trained(model, table(spark, letters), classes, TOKENIZER)
    own = np.append(0, ends[:-1])
    assert len(set(codes[own])) == len(letters)
    assert (np.abs(after.embed - model.embed)[codes[own]].max(axis=1) > 1e-5).all()


def test_windowed_scores_equal_a_plain_loop():
    random_ = np.random.default_rng(1)
    draw = lambda *shape: random_.normal(0, 0.5, shape).astype(np.float32)
    d, c, w, s = attention.DIMENSIONS, attention.CLASSES, attention.WINDOW, attention.SCORED
    model = attention.AttentionModel(draw(50, d), draw(d, d), draw(d, d), draw(d, d), draw(w), draw(d, c), draw(c))
    ends = np.cumsum([1, 7, 8, 9, 40])
    starts = np.append(0, ends[:-1])
    inputs, classes = random_.integers(50, size=ends[-1]), random_.integers(c, size=ends[-1])
    expected = []
    for start, end in zip(starts, ends, strict=True):
        total = 0.0
        for at in range(start, end):
            first = start + (at - start) // s * s - (w - s)
            seen = np.arange(max(start, first), at + 1)
            x = model.embed[inputs[seen]]
            weights = np.exp((x @ model.key) @ (x[-1] @ model.query) + model.distance[at - seen])
            logits = (x[-1] + weights / weights.sum() @ (x @ model.value)) @ model.layer + model.bias
            total += logits[classes[at]] - np.log(np.exp(logits).sum())
        expected.append(total)
    assert np.allclose(model.log_probabilities(inputs, classes, starts, ends), expected, rtol=1e-4)


def test_checksum_matches_the_text(spark):
    rows = table(spark, ODD).selectExpr("doc_id", "crc32(cast(coalesce(text, '') as binary)) c").collect()
    assert [r.c for r in rows] == [zlib.crc32((t or "").encode()) for t in ODD]
