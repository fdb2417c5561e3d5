"""Licence scan against brute force and over the licences' own texts."""

from __future__ import annotations

import random

import pytest

from cartlens.llm.license_scan import LICENCES, PHRASES, Scanner, licence_texts, scan_licences, split_words


@pytest.fixture(scope="module")
def scanner():
    return Scanner(PHRASES, licence_texts(), 4, 8, 20)


def _labels(scanner, text):
    return {s["label"] for s in scanner.scan(text.encode())[2]}


def test_every_licence_is_known_by_its_whole_text_and_by_a_middle_part(scanner):
    texts = {label: text for text, label in licence_texts().items() if len(text) > 100}
    assert sorted(texts) == sorted(LICENCES)
    words = {label: b" ".join(split_words(t.encode())).decode() for label, t in texts.items()}
    for label, text in texts.items():
        spans = scanner.scan(b"some words before " + text.encode() + b" and after")[2]
        best = max(spans, key=lambda s: s["words"])
        assert best["label"] == label and best["share"] == 1.0
        w = words[label].split()
        part = " ".join(w[len(w) // 2 : len(w) // 2 + 60])
        holders = {other for other, t in words.items() if part in t}
        assert _labels(scanner, f"so it says {part} and no more") == holders


def test_versions_are_told_apart_and_plain_prose_has_no_licence(scanner):
    assert _labels(scanner, "It is under the GNU General Public License version 2.") == {"gpl-2"}
    assert _labels(scanner, "It is under the GNU General Public License, version 3.") == {"gpl-3"}
    assert _labels(scanner, "It is under the GNU General Public License.") == set()
    assert _labels(scanner, "The terms of the contract were as follows, and in the case of a dispute the court of the county decides.") == set()


def test_matching_statistics_and_phrases_equal_brute_force():
    rnd = random.Random(3)
    for _ in range(60):
        made = lambda n: [rnd.choice("abc") for _ in range(n)]
        phrases = {" ".join(made(rnd.randrange(2, 5))): str(i) for i in range(3)}
        templates = {" ".join(made(rnd.randrange(4, 20))): f"t{i}" for i in range(3)}
        scanner = Scanner(phrases, templates, 3, 2, 6)
        words = made(50)
        known = [t.split() for t in [*phrases, *templates]]
        holds = lambda run: any(run == k[i : i + len(run)] for k in known for i in range(len(k)))
        want = {}
        for end in range(1, 51):
            length = max((n for n in range(end + 1) if n == 0 or holds(words[end - n : end])))
            if length >= scanner.seed:
                want[end] = length
        assert {end: length for end, length, _ in scanner.runs([w.encode() for w in words])} == want
        n, places, _ = scanner.scan(" ".join(words).encode())
        found = sorted((p["label"], p["start"]) for p in places)
        assert n == 50 and found == sorted((label, i) for p, label in phrases.items() for i in range(50) if words[i : i + len(p.split())] == p.split())


def test_odd_texts(spark):
    rows = [(1, None), (None, ""), (2, "..."), (3, "Under the MIT License"), (3, "Under the MIT License")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, len(r.phrases), len(r.spans)) for r in got) == [(0, 0, 0)] * 3 + [(4, 1, 0)] * 2
