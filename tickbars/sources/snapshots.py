"""Tables that a stream appends to while maintenance rewrites them, without losing or reviving a row.

A table is a folder with three parts::

    batches/batch_id=7/event_date=2026-03-10/   what the stream appended, one folder for each micro-batch
    files/write=<id>/event_date=2026-03-10/     what maintenance wrote; no name is ever used twice
    snapshots/00000004/                         which files are current, and the last batch that they hold

Readers take the newest complete snapshot and the complete batches after it. Maintenance
writes new files first and then one new snapshot, so a stop at any point leaves the table
as it was, and whatever the stopped attempt wrote is never read. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import DATE_COLUMN

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class Snapshot:
    """What a table consists of besides the batches after ``through``."""

    number: int = -1
    through: int = -1
    files: tuple[tuple[dt.date, str], ...] = ()  # the writes that hold each date

    def dates(self) -> list[dt.date]:
        return sorted({date for date, _ in self.files})


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``, on whatever file system it is."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [entry.getPath().getName() for entry in system.listStatus(root)] if system.exists(root) else []


def _is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the write into ``folder`` ended: Spark marks that with an empty file."""
    return "_SUCCESS" in _folders(spark, folder)


def _newest(spark: SparkSession, path: str) -> str | None:
    """The name of the newest complete snapshot."""
    names = sorted(_folders(spark, f"{path}/snapshots"), reverse=True)
    return next((name for name in names if _is_complete(spark, f"{path}/snapshots/{name}")), None)


def current_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """The newest complete snapshot; of a table without one, a snapshot without files."""
    name = _newest(spark, path)
    if name is None:
        return Snapshot()
    rows = spark.read.schema("day date, written string, through long").parquet(f"{path}/snapshots/{name}").collect()
    files = tuple(sorted((row.day, row.written) for row in rows if row.written is not None))
    return Snapshot(int(name), rows[0].through, files)


def commit(spark: SparkSession, path: str, before: Snapshot, files: list[tuple[dt.date, str]], through: int) -> None:
    """Make ``files`` the table, in place of what ``before`` named.

    One maintenance job at a time: if another one has committed since ``before`` was read, this fails.
    """
    if int(_newest(spark, path) or -1) != before.number:
        raise RuntimeError(f"{path} was changed by another job; run this one again")
    number = max(map(int, _folders(spark, f"{path}/snapshots")), default=-1) + 1
    rows = [(date, written, through) for date, written in files] or [(None, None, through)]
    snapshot = spark.createDataFrame(rows, "day date, written string, through long")
    snapshot.coalesce(1).write.mode("error").parquet(f"{path}/snapshots/{number:08d}")


def new_files(path: str) -> tuple[str, str]:
    """A name for a new write, never used before, and the folder to write it to."""
    written = uuid.uuid4().hex
    return written, f"{path}/files/write={written}"


def read_files(spark: SparkSession, path: str, snapshot: Snapshot, schema: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The rows in the snapshot's files, with their date; only the folders of ``dates`` are looked at, if given."""
    wanted = snapshot.files if dates is None else [file for file in snapshot.files if file[0] in set(dates)]
    dated = f"{schema}, {DATE_COLUMN} date"
    if not wanted:
        return spark.createDataFrame([], dated)
    folders = [f"{path}/files/write={written}/{DATE_COLUMN}={date}" for date, written in wanted]
    return spark.read.schema(dated).option("basePath", f"{path}/files").parquet(*folders).drop("write")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch, split by date. A retry replaces an unfinished attempt and leaves a finished one."""
    folder = f"{path}/batches/{BATCH_COLUMN}={batch_id}"
    if not _is_complete(df.sparkSession, folder):
        df.write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(folder)


def batches_after(spark: SparkSession, path: str, through: int) -> list[int]:
    """Ids of the complete batches after ``through``; one that is still being written is not among them."""
    ids = sorted(int(name.partition("=")[2]) for name in _folders(spark, f"{path}/batches") if "=" in name)
    return [at for at in ids if at > through and _is_complete(spark, f"{path}/batches/{BATCH_COLUMN}={at}")]


def read_batch_rows(spark: SparkSession, path: str, ids: list[int], schema: str) -> DataFrame:
    """The rows of the given batches, with their date and batch id."""
    dated = f"{schema}, {DATE_COLUMN} date, {BATCH_COLUMN} long"
    if not ids:
        return spark.createDataFrame([], dated)
    folders = [f"{path}/batches/{BATCH_COLUMN}={at}" for at in ids]
    return spark.read.schema(dated).option("basePath", f"{path}/batches").parquet(*folders)


def dates_in(rows: DataFrame) -> list[dt.date]:
    """The dates that ``rows`` touch; there is one for each day, so the list stays short."""
    return sorted(row[0] for row in rows.select(F.col(DATE_COLUMN)).distinct().collect())
