"""Clean a corpus of documents and tokenise what is left.

Each stage takes the documents that the one before it kept. All but the last give
back documents with their columns unchanged; the last gives their token ids.
Documents with a null id pass every stage that drops by id. Rows that repeat an id
share its fate where a stage drops by id. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, language_id
from tickbars.llm.queries import read_corpus, vocabulary_file
from tickbars.llm.tables import without_ids, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters."""
    model = language_id.learn(docs.filter(~language_id.held_out()))
    found = language_id.identify(docs, model)
    return without_ids(docs, found.filter(found.lang_pred == language_id.UNDETERMINED).select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; one of a few words counts only if it is most of the document."""
    leaks = decontaminate.find_leaks(docs, read_corpus(spark, sf_dir, "benchmark")).filter(decontaminate.is_copied())
    return without_ids(docs, leaks.select("doc_id"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    decoded = byte_bpe.encode_texts(docs, vocabulary, decode=True)
    return decoded.withColumn("decoded", decoded.decoded.cast("string"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-').lower()}")
    return docs
