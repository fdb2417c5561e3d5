"""Each text operator against a brute-force version on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.llm import context_tree, decontaminate, language_id, license_scan, ngram_join, repeats, sharding

SCHEMA = "doc_id long, text string, id string, data string, n int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, periodic and odd ones."""
    rnd = random.Random(3)
    words = ["tea", "Kettle", "green", "été", "of", "the", "mill", "straße", "7up", "a"]
    make = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", "s", "er"]) for _ in range(n))
    passage, long = make(40), make(3000)
    out = [None, "", " \n\t", "...", "tea", "Tea", "tea tea tea", "ab" * 400, "ab" * 300, long, long + " end", "x " + passage, passage + " y", make(60)]
    near = make(80).split()
    out += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in (0, 20, 40, 79)] + [" ".join(near)] * 3
    return [(i * 3 % 101, t) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in texts], SCHEMA).repartition(3)


def test_repeats_match_brute_force(docs, texts):
    first, k = {}, 50
    raw = {i: (t or "").encode() for i, t in texts}
    for i in sorted(raw):
        for at in range(len(raw[i]) - k + 1):
            first.setdefault(raw[i][at : at + k], i)
    got = {r.doc_id: r for r in repeats.without_repeats(docs, block_bytes=2000).collect()}
    for i, t in raw.items():
        gone = bytearray(len(t))
        for at in range(len(t) - k + 1):
            if first[t[at : at + k]] < i:
                gone[at : at + k] = b"\1" * k
        assert bytes(got[i].kept) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in got[i].removed) == sum(gone)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, texts, size, percent):
    sets = {}
    for i, t in texts:
        w = spaced(t)
        sets[i] = {tuple(w[a : a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    got = ngram_join.near_duplicates(docs, size, percent, block_bytes=2000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), top(i)) for i, s in sets.items()}


def test_rows_that_share_an_id_or_have_none_keep_their_own_links(spark):
    words = [[f"{name}{n}" for n in range(60)] for name in ("tea", "jam", "cup")]
    near = [" ".join([*w[:-1], "other"]) for w in words]
    tea, jam, cup = (" ".join(w) for w in words)
    made = [(5, tea), (5, jam), (7, near[0]), (8, near[1]), (None, cup), (None, near[2]), (None, near[0]), (9, cup), (3, None), (None, None), (2, near[1])]
    got = ngram_join.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), size=4, percent=85).collect()
    classes = sorted((r.doc_id or 0, r.component_id or 0) for r in got)
    assert classes == [(0, 0), (0, 5), (0, 9), (0, 9), (2, 2), (3, 3), (5, 2), (5, 5), (7, 5), (8, 2), (9, 9)]


def test_word_baseline_and_proper_probabilities(spark, docs, texts):
    got = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") % 2 == 0, block_bytes=2000).collect()}
    count = Counter(w for i, t in texts if i % 2 == 0 for w in [*spaced(t), None])
    total, types = sum(count.values()), len(count)
    for i, t in texts:
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (types + 1))) for w in [*spaced(t), None])
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0
    # All one-byte continuations of a text and its end share a probability of at most 1.
    made = [(k, "tea" + chr(k)) for k in range(32, 127) if not 65 <= k <= 90] + [(200, "tea"), (300, "teas teas")]
    scored = context_tree.score_texts(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") == 300).collect()
    assert sum(10**r.score for r in scored if r.doc_id < 300) <= 1


def test_contamination_matches_brute_force(spark, docs, texts):
    items = [("i1", texts[11][1]), ("i2", "Tea!"), ("i3", None), ("i4", "..."), ("i5", " ".join(plain(texts[9][1])[100:140])), ("i2", "Tea!")]
    windows = defaultdict(set)
    for name, t in items:
        w = plain(t)
        for at in range(max(1, len(w) - 9)):
            if w:
                windows[tuple(w[at : at + 10])].add(name)
    got = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, t in texts:
        w, hit, names = plain(t), set(), set()
        for window, held in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= held
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(names))


def test_null_and_repeated_ids_are_judged_by_their_own_texts(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, f"a {passage} b"), (None, "clean"), (None, None), (5, passage), (5, "three clean words"), (5, passage)]
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    got = decontaminate.contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, len(r["items"])) for r in got) == [(0, 0, 0, 0), (0, 1, 0, 0), (0, 14, 12, 1), (5, 3, 0, 0), (5, 12, 12, 1), (5, 12, 12, 1)]


def test_licences(spark):
    permission = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"
    rows = [(1, "Under the MIT License. under the mit license"), (2, "x " + permission.replace("free of charge", "gratis") + " y"), (3, None), (4, "apache license"), (5, "CC BY-NC")]
    got = {r.doc_id: r for r in license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.start) for p in got[1].phrases] == [("mit", 0), ("mit", 4)]
    assert {s.label for s in got[2].spans} == {"mit"} and not got[2].phrases
    assert got[3].n_words == 0 and not got[4].phrases and not got[4].spans
    assert [p.label for p in got[5].phrases] == ["cc-by-nc"]


def test_languages_on_held_out_texts(spark):
    rnd = random.Random(1)
    words = {"en": ["the", "house", "which", "thing", "would"], "de": ["der", "schiff", "nicht", "zwischen", "über"]}
    rows = [(i, lang, " ".join(rnd.choice(words[lang]) for _ in range(12))) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, None, None), (101, "en", "123 ..."), (102, None, "ж")]
    got = language_id.identify(spark.createDataFrame(rows, "doc_id long, lang string, text string"), F.col("doc_id") % 4 != 2).collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in got if r.doc_id < 100)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id in (100, 101)} == {100: "und", 101: "und"}
    assert next(r for r in got if r.doc_id == 102).lang_pred in words


def test_a_prediction_depends_on_its_own_text_only(spark):
    rnd = random.Random(5)
    words = {"en": ["the", "house", "would"], "de": ["der", "hause", "würde"]}
    rows = [(i, lang, " ".join(rnd.choice(words[lang]) for _ in range(rnd.randint(1, 3)))) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200 + i, None, t) for i, t in enumerate(["d", "t", "de", "th", "", "h"])]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.learn(table)
    orders = [table.coalesce(1).sortWithinPartitions(key) for key in (F.col("doc_id"), F.col("doc_id").desc(), F.crc32("text"))] + [table.repartition(7)]
    results = [{r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(t, model).collect()} for t in orders]
    assert all(r == results[0] for r in results)


def test_shards_are_even_and_gapless(spark, docs, texts):
    rows = spark.createDataFrame([(i, "w" * (i % 50)) for i in range(2000)] + [(5000 + i, "same") for i in range(900)], "doc_id long, text string")
    got = sharding.shard_documents(rows).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == 2900 and max(size.values()) - min(size.values()) <= 0.05 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs).count() == len(texts)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    assert repeats.without_repeats(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert context_tree.score_texts(none, F.lit(True)).count() == 0
    assert decontaminate.contamination(docs, items).where("n_hit > 0").count() == 0
    assert license_scan.scan_licences(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert language_id.identify(none.withColumn("lang", F.lit("en")), F.lit(True)).count() == 0
