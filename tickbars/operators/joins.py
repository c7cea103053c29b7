"""Helpers that size work: broadcast only what is proven small, spread what is too narrow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count reads at most ``max_rows + 1`` rows, so checking a large input
    stops early; above the bound the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its scan gives fewer tasks than cores.

    Used before per-row parsing and decoding. A large input already has more
    splits than cores and is left as it is; a small file read as one task
    would otherwise be parsed on a single core.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:  # a session without RDD access (Spark Connect): leave the input as it is
        return df
    return df.repartition(cores) if narrow else df
