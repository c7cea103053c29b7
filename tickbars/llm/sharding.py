"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts form a group that must stay together. Groups are taken
from the largest to the smallest and each goes to the shard that holds the fewest
bytes so far. Groups of one size are interchangeable, so the schedule is made of
how many groups there are of each size: sizes that differ are few, however many
groups there are (a corpus of B bytes has at most the square root of 2B of them).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.tables import written

ROWS_PER_RUN = 100_000
MOST_FREQUENT = 1 << 12  # groups with at least this fraction of all rows are joined apart; there are no more than this
_ONE_BY_ONE = 64


def _below(loads: list[int], size: int, level: int) -> list[int]:
    """How many items of ``size`` each shard takes while its load is below ``level``."""
    return [max(0, -((load - level) // size)) for load in loads]


def longest_first(classes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Give ``count`` items of each ``size`` to shards, the largest first, each to the least loaded.

    Returns for each size, from the largest, how many of its items each shard gets.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, count in sorted(classes, reverse=True):
        taken = [0] * shards
        if count > _ONE_BY_ONE:
            # the same choices at once: all shards fill up to the highest level that the items reach
            held = [load for load, _ in sorted(loads, key=lambda item: item[1])]
            low, high = min(held), min(held) + (count + 1) * size
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if sum(_below(held, size, middle)) <= count else (low, middle)
            taken = _below(held, size, low)
            loads = [(load + items * size, shard) for shard, (load, items) in enumerate(zip(held, taken, strict=True))]
            heapq.heapify(loads)
        for _ in range(count - sum(taken)):
            load, shard = loads[0]
            taken[shard] += 1
            heapq.heapreplace(loads, (load + size, shard))
        placed.append((size, taken))
    return placed


def _numbered(rows: DataFrame, by: str, order: list[str | Column], runs: int, name: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0, without bringing them all to one task."""
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    # number rows within short runs, then shift each run past the runs before it
    before = Window.partitionBy(by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(by, "_run")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = Window.partitionBy(by, "_run").orderBy(*order)
    numbered = rows.withColumn("_number", F.row_number().over(within) - 1).join(offsets, [by, "_run"])
    return numbered.withColumn(name, F.col("_offset") + F.col("_number")).drop("_run", "_offset", "_number")


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one (a null text counts as empty) and
    the shards' total sizes are as near equal as whole groups allow. ``slot``
    numbers the rows of a shard from 0 without gaps; rows that repeat an id get a
    slot each. An empty table gives an empty result.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_group"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    groups = written(groups, "shard-groups")
    sizes = groups.groupBy("_bytes").agg(F.count(F.lit(1)).alias("groups"), F.sum("_rows").alias("rows")).toArrow()
    count = sum(sizes.column("rows").to_pylist())
    runs = max(64, -(-count // ROWS_PER_RUN))
    placed = longest_first(zip(*(sizes.column(at).to_pylist() for at in ("_bytes", "groups")), strict=True), shards)
    schedule = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "_bytes": pa.array([size for size, _ in placed], pa.int64()),
                "_taken": pa.array([taken for _, taken in placed], pa.list_(pa.int64())),
            }
        )
    )
    # the groups of a size go to shard 0 up to the number that it takes, then to shard 1, and so on
    passed = F.aggregate(
        "_taken",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")),
        lambda state, taken: F.struct(
            (state.end + taken).alias("end"),
            (state.shard + F.when(state.end + taken <= F.col("_at"), 1).otherwise(0)).alias("shard"),
        ),
    )
    numbered = _numbered(groups, "_bytes", ["_group"], runs, "_at").join(schedule, "_bytes")
    sharded = written(numbered.select("_group", "_rows", passed.shard.alias("shard")), "shard-groups")
    frequent = F.col("_rows") * MOST_FREQUENT >= count
    few = sharded.filter(frequent).select("_group", F.col("shard").alias("_shard"))
    marked = rows.join(F.broadcast(few), "_group", "left")
    rest = marked.filter("_shard IS NULL").drop("_shard").join(sharded.filter(~frequent).drop("_rows"), "_group")
    whole = marked.filter("_shard IS NOT NULL").withColumnRenamed("_shard", "shard").unionByName(rest)
    return _numbered(whole, "shard", [id_col, "text_crc32"], runs, "slot").select(
        id_col, "size", "text_crc32", "shard", "slot"
    )
