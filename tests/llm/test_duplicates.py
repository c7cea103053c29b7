"""Exact, partial and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import COLUMNS, documents, words
from tickbars.llm import exact_dedup, jaccard_join, substring_dedup, tables


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents():
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(row) for row in exact_dedup.label_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.label_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def test_exact_copies_without_ids_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "a\tb"), (None, None)], "doc_id long, text string")
    assert sorted(str(row.doc_id) for row in exact_dedup.drop_copies(rows).collect()) == ["3", "None", "None"]


def test_repeated_passages(docs, nothing):
    seen, expected = set(), {}
    for doc_id, text, *_ in documents():
        found = words(text)
        removed = [False] * len(found)
        for at in range(len(found) - substring_dedup.WINDOW + 1):
            window = tuple(found[at : at + substring_dedup.WINDOW])
            if window in seen:
                removed[at : at + substring_dedup.WINDOW] = [True] * substring_dedup.WINDOW
            seen.add(window)
        kept = " ".join(word for word, gone in zip(found, removed, strict=True) if not gone)
        expected[doc_id] = (len(found), sum(removed), kept)
    got = {row.doc_id: tuple(row)[1:] for row in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_passages_of_rows_that_repeat_an_id(spark):
    text = " ".join(f"w{at}" for at in range(40))
    rows = spark.createDataFrame([(7, text), (7, text), (9, text)], "doc_id long, text string")
    for parts in (1, 3):  # whether they lie in one partition or several
        found = substring_dedup.remove_repeats(rows.repartition(parts)).collect()
        removed = sorted((row.doc_id, row.n_removed) for row in found)
        assert removed == [(7, 0), (7, 0), (9, 40)]


def _linked_groups() -> dict[int, tuple[int, int]]:
    sets, group = {}, {}
    for doc_id, text, *_ in documents():
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words(text)]
        runs = {tuple(found[at : at + 5]) for at in range(len(found) - 4)} or ({tuple(found)} if found else set())
        sets[doc_id], group[doc_id] = runs, doc_id
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if of == high else of for doc, of in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_duplicates(docs, nothing):
    got = {row.doc_id: tuple(row)[1:] for row in jaccard_join.near_duplicates(docs).collect()}
    expected = _linked_groups()
    assert got == expected
    assert jaccard_join.near_duplicates(nothing).count() == 0
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {group for _, group in expected.values()}


def test_documents_from_one_template_and_repeated_ids(spark):
    template = " ".join(f"t{at}" for at in range(79))  # 75 of about 100 shingles, too few for a link
    texts = {i: template + "".join(f" u{i}x{at}" for at in range(25)) for i in range(60)}
    texts |= {100 + i: texts[i].rsplit(" ", 3)[0] for i in range(0, 60, 7)}
    rows = [*texts.items(), (5, texts[5]), (None, texts[7])]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {(row.doc_id, row.component_id) for row in got}
    assert len(got) == len(rows)
    assert groups == {(i, i if i < 100 else i - 100) for i in texts} | {(None, None)}


def test_key_filters_grow_and_never_miss(spark, monkeypatch):
    assert tables.filter_bits(0) == tables.filter_bits(1000) == tables.LEAST_FILTER_BITS
    assert tables.BITS_PER_KEY * 50_000_000 <= tables.filter_bits(50_000_000) < tables.filter_bits(10**10)
    monkeypatch.setattr(tables, "LEAST_FILTER_BITS", 1 << 15)
    for count in (100, 40_000):  # one chunk of bits, then several
        flagged = tables.flag_possible(
            spark.range(4 * count).withColumn("_bits", tables.F.lit("clash")),
            tables.F.col("id"),
            tables.key_filter(spark.range(count).toDF("key")),
            "maybe",
        )
        found = {row.id for row in flagged.filter("maybe").collect()}
        assert set(range(count)) <= found and len(found) < 1.5 * count
