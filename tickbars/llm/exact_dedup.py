"""Exact duplicate texts, found by progressive refinement.

Texts are equal when they are identical after every run of white space
(space, ``\\x09-\\x0D``) is replaced by one space; a null text counts as empty.
Rows are grouped by the length of that text, then by a hash of its beginning,
and only rows whose group still has company are read again for a full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import flag_possible, key_filter, without_ids, written

PREFIX_CHARS = 256


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shared(keys: DataFrame, *by: str) -> DataFrame:
    return keys.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").drop("_rows")


def hashed_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_sha256)`` of the rows that share length and prefix hash with another row."""
    docs, text = docs.select(id_col, text_col), normalised(F.col(text_col))
    length, prefix = F.length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    keys = written(docs.select(length.alias("length"), prefix.alias("prefix")), "exact-keys")
    same_length = keys.join(_shared(keys, "length"), "length", "left_semi")
    same_prefix = _shared(same_length, "length", "prefix")
    survivors = key_filter(written(same_prefix.select(F.xxhash64("length", "prefix").alias("key")), "exact-prefixes"))
    flagged = flag_possible(docs, F.xxhash64(length, prefix), survivors, "_maybe").filter("_maybe")
    return flagged.select(F.col(id_col), F.sha2(text, 256).alias("text_sha256"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` of every text that more than one row holds.

    ``keep_id`` is the smallest id of the group, null if all its ids are null.
    """
    return (
        hashed_candidates(docs, id_col, text_col)
        .groupBy("text_sha256")
        .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Rows whose id is null cannot be named by ``keep_id``: they are kept and only
    count towards ``group_size``. Rows that repeat the kept id are kept too. An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", F.col(id_col))
    return rows.join(copy_groups(docs, id_col, text_col), "text_sha256", "left").select(
        id_col,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(id_col) == keep, F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id."""
    hashed = written(hashed_candidates(docs, id_col, text_col), "exact-hashes")
    keep = hashed.groupBy("text_sha256").agg(F.min(id_col).alias("_keep"))
    dropped = hashed.join(keep, "text_sha256").filter(F.col(id_col) != F.col("_keep"))
    return without_ids(docs, dropped.select(id_col), id_col)
