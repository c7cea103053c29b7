"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def configure(spark: SparkSession, *, rocksdb_state: bool = False) -> SparkSession:
    """Settings every job relies on: UTC display times and adaptive execution.

    The computations themselves are time-zone independent; UTC only makes
    timestamps print as the feed stamps them. ``rocksdb_state`` keeps streaming
    state (open bars, per-symbol last prices) in RocksDB on local disk instead
    of executor memory, for streams with many open keys; it must be chosen
    before a checkpoint is first written.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # a frame that repeats a key is still valid JSON; the last value counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if rocksdb_state:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own, which is then also
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="tickbars-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key] + "/rdd")
    return _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, under the shared root."""
    return f"{shared_root(spark)}/tickbars/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")
