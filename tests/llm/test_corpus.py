"""Languages, benchmark leaks, URL verdicts, shards and the whole pipeline."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import COLUMNS, documents
from tickbars.llm import decontaminate, language_id, sharding, url_filter
from tickbars.llm.queries import read_corpus


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_corpus(spark, sf001)
    model = language_id.learn(docs.filter(~language_id.held_out()))
    found = language_id.identify(docs.filter(language_id.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.98 * len(rows)
    # two languages in one text give a span each
    by_lang = {row.lang: row.text for row in docs.filter("n_chars > 1500").select("lang", "text").collect()}
    mixed = spark.createDataFrame([(1, by_lang["en"] + " " + by_lang["es"]), (2, None), (3, "12 !?"), (4, "")], "doc_id long, text string")
    found = {row.doc_id: row for row in language_id.identify(mixed, model).collect()}
    assert [span.lang for span in found[1].spans] == ["en", "es"]
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3, 4)] == [("und", 0.0)] * 3


def test_leaked_items_are_found_with_some_words_changed(spark):
    random.seed(2)
    vocabulary = ["".join(random.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [(i, " ".join(random.choices(vocabulary, k=random.randint(12, 50)))) for i in range(60)]
    docs, expected = [(1000, None), (1001, ""), (1002, " ".join(random.choices(vocabulary, k=4000)))], set()
    for item, text in items:
        changed = text.split()
        for _ in range(decontaminate.allowed_edits(len(changed))):
            changed[random.randrange(len(changed))] = random.choice(vocabulary)
        docs.append((item, " ".join([*random.choices(vocabulary, k=70), *changed, *random.choices(vocabulary, k=20)])))
        expected.add((item, item))
    items += [(900, None), (902, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), table)
    got = {(row.doc_id, row.item_id) for row in found.collect()}
    assert got <= expected and len(got) >= 0.95 * len(expected)


def test_short_and_unchanged_items_are_found_like_by_brute_force(spark):
    random.seed(4)
    items = [(at, " ".join(random.choices("abc", k=random.randint(1, 7)))) for at in range(40)]
    items += [(50, items[0][1]), (51, None), (52, " "), (53, " ".join(f"w{at}" for at in range(12)))]
    docs = [(at, " \n".join(random.choices("abcD", k=random.randint(0, 12)))) for at in range(60)]
    docs += [(70, None), (71, f"a {items[-1][1]} b"), (72, items[5][1].upper())]
    expected = set()
    for doc_id, text in docs:
        found = (text or "").lower().split()
        for item_id, item in items:
            item = (item or "").split()
            places = [at for at in range(len(found) - len(item) + 1) if item and found[at : at + len(item)] == item]
            if places:
                expected.add((doc_id, item_id, places[0], 0, len(item), len(found)))
    table, benchmark = (
        spark.createDataFrame([(*row, "clash") for row in rows], f"{key} long, text string, edits string")
        for key, rows in (("doc_id", docs), ("item_id", items))
    )
    got = decontaminate.find_leaks(table, benchmark)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    copied = {row.item_id for row in got.filter("doc_id = 72").filter(decontaminate.is_copied()).collect()}
    assert 5 in copied
    assert decontaminate.find_leaks(table.filter("false"), benchmark).count() == 0
    assert decontaminate.find_leaks(table, benchmark.filter("false")).count() == 0


def test_url_rules_come_before_the_classifier(spark):
    urls = [
        ("https://a.net/x", "a.net", "/x", "net/", "block"),
        ("HTTP://WWW.Example.NET/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://casino.com?x", "casino.com", "", None, "block"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(at, url[0]) for at, url in enumerate(urls)], "page_id long, url string")
    # made-up labels
    labels = [(f"http://{name}{i}.com", name == "casino") for name in ("casino", "notexample") for i in range(5)]
    model = url_filter.train(spark.createDataFrame(labels, "url string, blocked boolean"))
    rules = {"net/": "block", "example.net/en/": "allow"}
    for row in url_filter.judge(pages, model, rules).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))


def _by_longest_rule(url: str | None, rules: dict[str, str]) -> tuple:
    _, found, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fitting = []
    for rule in rules:
        of_host, slash, of_path = rule.partition("/")
        if (host == of_host or host.endswith("." + of_host)) and path.startswith(slash + of_path):
            fitting.append(rule)
    rule = max(fitting, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


def test_url_rules_like_by_brute_force_and_without_labels(spark):
    random.seed(6)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    parts = ["example", "Example", ".", ".net", ".com", ".org", "net", "/", "/en/", "/de/", "/fr/", "?", "#", "://", "\n", "é"]
    urls = [None, "", "://", "a://b://net/"]
    urls += [random.choice(["http://", "HTTPS://", ""]) + "".join(random.choices(parts, k=random.randint(0, 7))) for _ in range(800)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.train(spark.createDataFrame([("http://a.b", None), (None, True)], "url string, blocked boolean"))
    assert model is None
    for row in url_filter.judge(pages, model, rules).collect():
        assert tuple(row)[1:] == _by_longest_rule(urls[row.page_id], rules), urls[row.page_id]
    assert url_filter.judge(pages.filter("false"), model, rules).count() == 0


def test_classifier_judges_urls_it_has_not_seen(spark):
    random.seed(7)
    # made-up names of unwanted and wanted sites
    names = {True: ["casino", "poker", "betting", "jackpot"], False: ["museum", "library", "weather", "physics"]}
    rows = []
    for at in range(400):
        blocked = at % 2 == 0
        name = random.choice(names[blocked]) + random.choice(["-", ""]) + "".join(random.choices("aeioklmnrst", k=4))
        rows.append((at, f"https://{random.choice(['www.', ''])}{name}.com/{random.randint(1, 999)}", blocked))
    table = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    model = url_filter.train(table.filter("page_id < 200").select("url", "blocked"))
    found = url_filter.judge(table.filter("page_id >= 200"), model, {}).collect()
    right = [(row.verdict == "block") == rows[row.page_id][2] for row in found]
    assert len(right) == 200 and sum(right) >= 190


def _least_loaded(sizes: list[int], shards: int) -> list[int]:
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rows = documents() + [(7, "ab cd", None, 1, ""), (7, "ab cd", None, 1, ""), (None, None, None, 1, "")]
    rows += [(1000 + at, f"{at:04}", None, 1, "") for at in range(300)]  # many groups of one size
    got = sharding.assign_shards(spark.createDataFrame(rows, COLUMNS), 3).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts)
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in got) == expected
    groups = Counter()
    for _, text in texts:
        groups[zlib.crc32(text)] += len(text) + 1
    assert len({(row.text_crc32, row.shard) for row in got}) == len(groups)
    loads = Counter()
    for row in got:
        loads[row.shard] += row.size
    assert [loads[shard] for shard in range(3)] == _least_loaded(list(groups.values()), 3)
    for shard, count in Counter(row.shard for row in got).items():
        assert sorted(row.slot for row in got if row.shard == shard) == list(range(count))
    assert sharding.assign_shards(spark.createDataFrame([], COLUMNS), 3).count() == 0


def test_longest_first():
    random.seed(3)
    for _ in range(200):
        classes = {random.randint(1, 50): random.choice((1, 2, 7, 65, 300, 1001)) for _ in range(random.randint(0, 9))}
        if random.random() < 0.5:
            classes[random.randint(1000, 90000)] = random.randint(1, 3)
        placed = sharding.longest_first(classes.items(), 5)
        assert {size: sum(taken) for size, taken in placed} == classes
        loads = [sum(size * taken[shard] for size, taken in placed) for shard in range(5)]
        assert loads == _least_loaded([size for size, count in classes.items() for _ in range(count)], 5)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_pipeline_keeps_clean_documents(spark, request, folder):
    import corpus_pipeline

    data_dir = request.getfixturevalue(folder)
    docs = read_corpus(spark, data_dir)
    kept = corpus_pipeline.run(spark, data_dir)
    assert kept.count() > 0.6 * docs.count()
    assert kept.join(docs, "doc_id").filter("decoded != text").count() == 0


def test_languages_without_anything_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "abc def", None), (None, None, None)], "doc_id long, text string, lang string")
    found = language_id.identify(rows, language_id.learn(rows)).collect()
    assert {(row.doc_id, row.lang_pred, row.score, tuple(row.spans)) for row in found} == {(1, "und", 0.0, ()), (None, "und", 0.0, ())}


def test_best_languages_of_words_like_by_brute_force():
    rng = np.random.default_rng(8)
    lengths = [0, 1, 6, 3, 0, 5, 2]
    first = np.concatenate([[0], np.cumsum(lengths)])
    for spread in (1, 10, 40):
        scores = (rng.normal(size=(first[-1], 3)) * spread).astype(np.float32)
        labels = language_id._viterbi(scores, first)
        for begin, end in itertools.pairwise(first):

            def total(path, begin=begin):
                switches = sum(a != b for a, b in itertools.pairwise(path))
                return sum(float(scores[begin + at, lang]) for at, lang in enumerate(path)) - language_id.SWITCH_PENALTY * switches

            best = max(map(total, itertools.product(range(3), repeat=int(end - begin))))
            assert total(labels[begin:end]) == pytest.approx(best)
