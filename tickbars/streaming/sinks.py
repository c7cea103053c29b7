"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

A micro-batch that is retried after a failure has the same id and the same
rows. Each batch therefore writes into folders named after its id with
overwrite, so a retry replaces what the failed attempt left instead of adding
to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``path``, replacing any earlier attempt of the same batch."""
    tagged = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame | None:
    """Every batch written under ``path``; if none was, an empty result with ``schema_ddl`` (or None)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema_ddl) if schema_ddl else None


def latest_revisions(revisions: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the row of the highest batch id: how an upsert log is read back.

    A key appears at most once per batch, so every column taken at the highest
    batch id comes from the same row; scalar ``max_by`` keeps the aggregation
    hash-based and combined map-side.
    """
    return revisions.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in columns])


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the full state of a small table as version ``batch_id`` (complete output mode).

    The version goes to its own folder first; only then does the one-row
    ``current`` pointer name it, so a reader sees the previous version or this
    one, never a part of it. A retried batch rewrites the same version.
    """
    write_batch(df, f"{path}/versions", batch_id)
    pointer = df.sparkSession.createDataFrame([(batch_id,)], f"{BATCH_COLUMN} long")
    pointer.coalesce(1).write.mode("overwrite").parquet(f"{path}/current")


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_version`, read from its folder alone.

    While the pointer is being replaced (or after a crash in between) it is
    missing; the newest version is then found from the versions themselves.
    """
    pointer = read_batches(spark, f"{path}/current")
    if pointer is None:
        newest = spark.read.parquet(f"{path}/versions").agg(F.max(BATCH_COLUMN)).first()[0]
    else:
        newest = pointer.first()[BATCH_COLUMN]
    return spark.read.parquet(f"{path}/versions/{BATCH_COLUMN}={newest}")
