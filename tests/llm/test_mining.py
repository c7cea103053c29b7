"""Clusters of vectors, collocations and repeated lines against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickbars.llm import centroids, collocations, line_dedup
from tickbars.llm.bloom import bloom_filter


def _vectors() -> list[tuple]:
    random.seed(7)
    rows = [(at, [random.gauss(at % 5, 0.7) for _ in range(6)]) for at in range(400)]
    rows += [(at, list(rows[3][1])) for at in (900, 901, 901)]  # equal vectors, one id twice
    rows += [(902, None), (903, []), (904, [1.0] * 5), (905, [math.nan] * 6), (906, [math.inf] + [0.0] * 5)]
    rows += [(907, [None] + [1.0] * 5), (908, [1e30] * 6), (None, [0.5] * 6), (909, [-0.0001] * 6), (910, [131071.5] * 6)]
    return rows


def _expected_clusters(clusters: int, rounds: int) -> Counter:
    rows = [(i, v) for i, v in _vectors() if v and len(v) == 6 and all(x is not None and abs(x) < 131072 for x in v)]
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    known = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    middle = [v for _, v in known[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), at) for at, c in enumerate(middle))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in rows:
            groups[nearest(v)[1]].append(v)
        for at, group in groups.items():
            middle[at] = [sum(part) // len(group) for part in zip(*group, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return Counter((i, c, d, inertia[c], inertia.total(), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("clusters", [1, 4, 8])
@pytest.mark.parametrize("rounds", [0, 3, 10])
def test_clusters(spark, clusters, rounds):
    rows = [(i, v, "x", 1) for i, v in _vectors()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, cluster int").repartition(3)
    got = centroids.cluster_vectors(vectors, clusters, rounds, components=6)
    assert Counter(map(tuple, got.collect())) == _expected_clusters(clusters, rounds)


def test_clusters_of_few_or_no_vectors(spark):
    ddl = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], ddl)).collect() == []
    two = centroids.cluster_vectors(spark.createDataFrame([(1, [0.0] * 64), (2, [1.0] * 64)], ddl)).collect()
    assert {row.distance for row in two} == {0} and {row.cluster for row in two} == {0, 1}


def _texts() -> list[tuple]:
    random.seed(11)
    common = ["the", "of", "é", "Zz"]
    rows = [(None, "en"), ("", None), (" \t.,", "en"), ("x" * 5000, "en"), ("one", None)]
    for at in range(300):
        text = ""
        for _ in range(random.randint(1, 60)):
            text += random.choice([*common, *common, "new york city", "in spite of the", "a a a a a a", f"w{random.randint(0, 40)}"])
            text += random.choice([" ", " ", " ", " ", "\t ", ". ", ",", "\n", "\r\n"])
        rows.append((text, random.choice(["en", "en", "de", None])))
    return rows


def _expected_collocations(least: int, most: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in _texts():
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for begin in range(len(found)):
                for end in range(begin + 1, min(begin + 5, len(found)) + 1):
                    counts[lang, tuple(found[begin:end])] += 1
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    held = defaultdict(int)
    for (lang, phrase), a in frequent.items():
        for begin in range(len(phrase)):
            for end in range(begin + 2, len(phrase) + 1):
                if end - begin < len(phrase):
                    held[lang, phrase[begin:end]] = max(held[lang, phrase[begin:end]], a)
    rows = defaultdict(list)
    for (lang, phrase), a in frequent.items():
        if held[lang, phrase] < a:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            rows[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang in sorted(rows)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows[lang])[:most], 1)
    ]


@pytest.mark.parametrize(("group", "most"), [(10**6, 2000), (400, 2000), (60, 15)])
def test_collocations(spark, monkeypatch, group, most):
    """The result is the same however small the groups are that leading words are split into."""
    monkeypatch.setattr(collocations, "_LARGEST_GROUP", group)
    rows = [(text, lang, 1, "clash") for text, lang in _texts()]
    docs = spark.createDataFrame(rows, "text string, lang string, f int, word string").repartition(3)
    got = collocations.collocations(docs, least=20, most=most).orderBy("lang", "rank").collect()
    expected = _expected_collocations(20, most)
    assert len(expected) > 20
    assert [tuple(row) for row in got] == expected


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")).collect() == []


def _pages() -> list[tuple]:
    random.seed(13)
    shared = ["Terms of use apply", " terms OF use apply\t", "short", "ÀÉ é é é é é", "àé é é é é é", "123456789", "1234567890", "}"]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "Terms of use apply\nterms of use apply"), (None, "Terms of use apply"), (90, "x" * 9999)]
    rows += [(91, "x" * 9999 + "\r\n"), (92, "twice in one\ntwice in one"), (93, "same id of two"), (93, "same id of two")]
    for at in range(10, 80):
        rows.append((at, "\n".join(random.choice([*shared, f"line number {random.randint(0, 300)}"]) for _ in range(random.randint(1, 9)))))
    return rows


def test_repeated_lines(spark):
    def key(line):
        line = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
        return line if len(line) >= 10 else None

    first = {}
    for doc, text in sorted((row for row in _pages() if row[0] is not None), key=lambda row: row[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    expected = Counter()
    for doc, text in _pages():
        lines = (text or "").split("\n")
        stay = [line for line in lines if doc is None or key(line) is None or first[key(line)] == doc]
        expected[doc, len(lines), len(lines) - len(stay), "\n".join(stay)] += 1
    docs = spark.createDataFrame([(*row, 1, "clash") for row in _pages()], "doc_id long, text string, lines int, _maybe string")
    assert Counter(map(tuple, line_dedup.remove_repeated_lines(docs.repartition(4)).collect())) == expected
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bloom_filter(spark):
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 30_000)
    twice = hashes[:3000]
    rows = spark.createDataFrame([(int(h),) for h in [*hashes, *twice]], "h long").repartition(5)
    known, repeated = bloom_filter(rows), bloom_filter(rows, repeated=True)
    assert known.holds(hashes).all() and repeated.holds(twice).all()
    others = np.random.default_rng(4).integers(-(2**63), 2**63, 30_000)
    assert known.holds(others).mean() < 0.1
    assert repeated.holds(hashes[3000:]).mean() < 0.1
    assert not bloom_filter(rows.limit(0)).holds(hashes).any()
