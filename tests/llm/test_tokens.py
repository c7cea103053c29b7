"""Token ids, files and counts against the public tokenizer libraries."""

from __future__ import annotations

import io
import random
import re
from array import array

import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Digits, Sequence

from tests.llm.corpora import COLUMNS, documents
from tickbars.llm import byte_bpe, token_counts, token_files
from tickbars.llm.queries import MASKS, vocabulary_file


@pytest.fixture(scope="module")
def ranks_file():
    return vocabulary_file("byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def encoding(ranks_file):
    ranks = byte_bpe.read_ranks(ranks_file)
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


_ODD_PARTS = [" ", "  ", "\n", " \n", "\n ", "\t", "a", "the", "é", "日本", "123", ".", ", ", "!!", "'s", "don't", "\xa0", "\x85", "😀"]


def _odd_texts(count: int) -> list[str]:
    random.seed(count)
    return ["".join(random.choices(_ODD_PARTS, k=random.randint(0, 14))) for _ in range(count)]


def test_ids_equal_the_library_for_odd_white_space_and_scripts(ranks_file, encoding):
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(ranks_file))
    texts = [*_odd_texts(4000), "ab" * 3000, "the\n" * 50]
    ids = codec.encode(texts)
    assert [array("I", some).tolist() for some in ids] == [encoding.encode_ordinary(text) for text in texts]
    assert [codec.decode(some).decode() for some in ids] == texts


def test_encoding_and_decoding_a_table(spark, ranks_file, encoding):
    docs = spark.createDataFrame(documents(), COLUMNS)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file).collect()
    texts = {doc_id: text or "" for doc_id, text, *_ in documents()}
    assert {row.doc_id: bytes(row.decoded).decode() for row in rows} == texts
    for row in rows:
        assert array("I", bytes(row.token_ids)).tolist() == encoding.encode_ordinary(texts[row.doc_id])
    assert sorted(byte_bpe.encode_texts(docs, ranks_file, decode=True).collect()) == sorted(rows)


def test_token_files_round_trip(spark):
    vocabulary = vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = dict(enumerate([*_odd_texts(300), None, "", "<|endoftext|> is text"]))
    docs = spark.createDataFrame([(i, text) for i, text in texts.items()], "doc_id long, text string").repartition(4)
    files = token_files.write_token_files(docs, vocabulary, end_id=2)
    rows = {row.doc_id: row for row in token_files.read_token_files(files).collect()}
    start = 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[doc_id].start, array("I", bytes(rows[doc_id].token_ids)).tolist()) == (start, ids)
        start += len(ids)
    some = token_files.read_token_files(files, wanted=lambda ids: ids % 100 == 7)
    assert sorted(row.doc_id for row in some.collect()) == [7, 107, 207]
    nothing = token_files.write_token_files(docs.filter("false"), vocabulary, end_id=2)
    assert token_files.read_token_files(nothing).count() == 0


class _Watched:
    """A tokenizer that notes the texts it searches for places to cut."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self.searched = tokenizer, []

    def __getattr__(self, name: str):
        return getattr(self._tokenizer, name)

    def encode(self, text: str, **options):
        self.searched.append(text)
        return self._tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts: list[str], **options):
        self.searched += texts
        return self._tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("digits_first", [False, True])
def test_words_of_letters_are_merged_without_a_search_for_cuts(digits_first):
    tokenizer = Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8"))
    if digits_first:  # other rules for cuts, so that the library must apply them to every word
        tokenizer.pre_tokenizer = Sequence([Digits(), tokenizer.pre_tokenizer])
    watched = _Watched(tokenizer)
    encode = token_files._by_lines(watched)
    watched.searched.clear()
    words = ["word", " Straße", " 日本語", " přílišžluťoučký", " ĠĊ"]
    others = ["", " ", " a1", " it's", " end.\nNext\nline", " a\n\nb", " a\n b", "\n", " x\ty", "a ", "  b"]
    expected = [tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in words + others]
    assert [array("I", ids).tolist() for ids in encode(words + others)] == expected
    assert any("přílišžluťoučký" in text for text in watched.searched) == digits_first


def test_token_file_frames_are_independent_and_checked():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    documents = {5: b"abcd" * 100, 9: b"", 12: b"wxyz"}
    for doc_id, ids in documents.items():
        writer.add(doc_id, ids)
    writer.close()
    data = out.getvalue()
    reader = token_files.FrameReader(io.BytesIO(data), len(data))
    assert {int(i): reader.read(at) for at, i in enumerate(reader.doc_ids)} == documents
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert whole == b"".join(documents.values())


def test_counts_stay_right_under_edits(monkeypatch, encoding):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 4)

    def count(text: str) -> int:
        return len(encoding.encode_ordinary(text))

    for text in _odd_texts(3000):
        leaves = token_counts.cut_leaves(text)
        tree = token_counts.CountTree([len(leaf) for leaf in leaves], [count(leaf) for leaf in leaves])
        for _ in range(3):
            places = sorted(random.choices(range(len(text) + 1), k=2 * random.randint(1, 3)))
            edits = [(first, end, random.choice(_ODD_PARTS)) for first, end in zip(places[::2], places[1::2], strict=True)]
            expected, done = "", 0
            for first, end, replacement in edits:
                expected, done = expected + text[done:first] + replacement, end
            expected += text[done:]
            text, _ = tree.edit(text, edits, count)
            assert (text, tree.tokens) == (expected, count(expected))
            chars, tokens = tree.leaves()
            assert (chars.sum(), tokens.sum()) == (len(text), tree.tokens)


def test_counts_after_masking(spark, encoding, ranks_file):
    # made-up personal data
    texts = ["mail me@example.org or 10.0.0.1 now", "no match here", None, "+1 (555) 555-0100 4111111111111111 " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = ["mail <email> or <ip> now", "no match here", "", "<phone> <card> " * 30]
    got = {row.doc_id: (row.n_tokens, row.masked_tokens) for row in token_counts.count_masked(docs, ranks_file, MASKS).collect()}
    assert got == {
        at: (len(encoding.encode_ordinary(text or "")), len(encoding.encode_ordinary(after)))
        for at, (text, after) in enumerate(zip(texts, masked, strict=True))
    }


def test_masks_do_not_depend_on_other_matches():
    # made-up card number in Arabic digits
    card = "\u0664\u0661\u0661\u0661" * 4
    patterns = [(re.compile(pattern), mark) for pattern, mark in MASKS.items()]
    assert token_counts.find_matches(card, patterns) == [(0, 16, "<card>")]
    found = token_counts.find_matches("abcd ab", [(re.compile("bc"), "1"), (re.compile("ab|d"), "2")])
    assert found == [(1, 3, "1"), (3, 4, "2"), (5, 7, "2")]


def test_edits_follow_edits_and_rows_keep_apart(spark, encoding, ranks_file):
    text = "one two  three\nfour " * 40
    rows = [(1, text), (1, text), (None, "a b"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trees = token_counts.build_trees(docs, ranks_file)
    for word, other in (("two", "2 "), ("2", "zwei"), ("four", "")):
        trees = token_counts.recount(trees.withColumn("edits", token_counts.masking_edits("text", {word: other})), ranks_file)
        text = text.replace(word, other)
    got = sorted((row.doc_id or 0, row.text or "", row.n_tokens) for row in trees.collect())
    assert got == [(at, some, len(encoding.encode_ordinary(some))) for at, some in ((0, "a b"), (1, text), (1, text), (2, ""))]
    assert token_counts.count_masked(docs, ranks_file, MASKS).count() == 4
    assert token_counts.count_masked(docs.filter("false"), ranks_file, MASKS).count() == 0
