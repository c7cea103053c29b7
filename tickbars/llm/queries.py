"""Ready jobs over a folder that holds a corpus: each applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import (
    byte_bpe,
    centroids,
    collocations,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    sharding,
    substring_dedup,
    token_counts,
    token_files,
)
from tickbars.session import configure

ARROW_ROWS = 2000  # rows of text that a Python task holds at once
SHARDS = 8
END_OF_DOCUMENT = 2

# personal data that must not reach a training set, and what to write instead
MASKS = {
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+": "<email>",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "<ip>",
    r"\b\d{13,19}\b": "<card>",
    r"\+\d{1,3} \(\d{3}\) \d{3}-\d{4}": "<phone>",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how many words differ."""
    return decontaminate.find_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what stays."""
    kept = substring_dedup.remove_repeats(read_corpus(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.label_copies(read_corpus(spark, data_dir))


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document before and after personal data is masked."""
    vocabulary = vocabulary_file("byte_bpe_50k.tiktoken").read_bytes()
    return token_counts.count_masked(read_corpus(spark, data_dir), vocabulary, MASKS)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids start in the token files, read back from them."""
    vocabulary = vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    files = token_files.write_token_files(read_corpus(spark, data_dir), vocabulary, END_OF_DOCUMENT)
    return token_files.read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = read_corpus(spark, data_dir)
    model = language_id.learn(docs.filter(~language_id.held_out()))
    return language_id.identify(docs, model).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    return byte_bpe.encode_texts(read_corpus(spark, data_dir), vocabulary, decode=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for each document; shards hold nearly the same bytes."""
    return sharding.assign_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(read_corpus(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    return centroids.cluster_vectors(read_corpus(spark, data_dir, "embeddings"))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together most above chance."""
    return collocations.collocations(read_corpus(spark, data_dir))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document earlier documents also hold, and a digest of what stays."""
    kept = line_dedup.remove_repeated_lines(read_corpus(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
