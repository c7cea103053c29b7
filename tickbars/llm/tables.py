"""Intermediate tables and size-bounded row filters shared by the corpus operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.session import run_folder

LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 25, 1 << 30  # filters take 4 to 128 MB
BITS_PER_KEY = 8
_CHUNK_BITS = 1 << 15  # bits in one value of bitmap_construct_agg


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs no recomputation of it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


@dataclass
class KeyFilter:
    """A bitmap of hashed keys, in chunks ``_chunk, _bits`` that can always be broadcast."""

    bits: int
    chunks: DataFrame

    def bit(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.bits))


def filter_bits(keys: int) -> int:
    """Bits of a filter for so many different keys: a power of two that leaves most of them unset."""
    wanted = 1 << (BITS_PER_KEY * keys - 1).bit_length() if keys else 0
    return min(max(wanted, LEAST_FILTER_BITS), MOST_FILTER_BITS)


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter of the values in the single column of ``keys``, a written table, as it is read twice.

    It grows with the number of different keys up to ``MOST_FILTER_BITS``; beyond about
    130 million keys it lets more and more other rows through.
    """
    key = F.col(keys.columns[0])
    found = KeyFilter(filter_bits(keys.agg(F.approx_count_distinct(key)).first()[0]), keys)
    bit = found.bit(key)
    found.chunks = keys.groupBy((bit / _CHUNK_BITS).cast("int").alias("_chunk")).agg(
        F.bitmap_construct_agg(bit % _CHUNK_BITS).alias("_bits")
    )
    return found


def flag_possible(df: DataFrame, key: Column, keys: KeyFilter, name: str) -> DataFrame:
    """Add the boolean ``name``: false only if ``key`` is surely not among the filter's keys.

    The more keys the filter holds, the more rows are flagged needlessly; callers
    must check flagged rows exactly.
    """
    bit, chunk, bits = (unused(df, helper) for helper in ("_bit", "_chunk", "_bits"))
    place = F.col(bit) % _CHUNK_BITS
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.pow(F.lit(2), place % 8).cast("int")
    return (
        df.withColumn(bit, keys.bit(key))
        .withColumn(chunk, (F.col(bit) / _CHUNK_BITS).cast("int"))
        .join(F.broadcast(keys.chunks.toDF(chunk, bits)), chunk, "left")
        .withColumn(name, F.coalesce(byte, F.lit(0)).bitwiseAND(mask) != 0)
        .drop(bit, chunk, bits)
    )


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; rows with a null id stay.

    Whole rows are shuffled only where the bounded filter cannot clear them.
    """
    dropped = written(dropped.select(id_col), "dropped-ids")
    maybe = unused(docs, "_maybe")
    flagged = flag_possible(docs, F.col(id_col), key_filter(dropped), maybe)
    clear = flagged.filter(~F.col(maybe)).drop(maybe)
    rest = flagged.filter(maybe).drop(maybe).join(dropped, id_col, "left_anti")
    return clear.select(docs.columns).unionByName(rest.select(docs.columns))
