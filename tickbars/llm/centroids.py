"""k-means over integer vectors, exact and repeatable on any number of machines.

Every vector keeps its dot product with each centroid. When centroids move, only the
components that changed are multiplied and added to it, so a late round, in which
little moves, costs little. All sums are integers, so no order of adding them matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import written

SCALE = 1024
_MOST = 1 << 27  # with components below this, squared distances of 64 components fit 64 bits

_STATE = "ids array<bigint>, vectors binary, dots binary, clusters array<int>, distances array<bigint>, totals array<bigint>"


def _in_one_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _assigned(ids: pa.Array, vectors: np.ndarray, dots: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
    """A block of vectors with their nearest centroids and, for each of these, count, distance and component sums."""
    lengths = np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64)
    distances = lengths[:, None] - 2 * dots + np.einsum("ij,ij->i", centroids, centroids)
    nearest = distances.argmin(axis=1)  # the smallest number among ties
    distances = distances[np.arange(len(vectors)), nearest]
    totals = np.zeros((len(centroids), vectors.shape[1] + 2), dtype=np.int64)
    for cluster in range(len(centroids)):
        mine = nearest == cluster
        totals[cluster] = [mine.sum(), distances[mine].sum(), *vectors[mine].sum(axis=0, dtype=np.int64)]
    columns = [
        _in_one_row(ids),
        pa.array([vectors.tobytes()], pa.binary()),
        pa.array([dots.tobytes()], pa.binary()),
        _in_one_row(pa.array(nearest.astype(np.int32))),
        _in_one_row(pa.array(distances)),
        _in_one_row(pa.array(totals.ravel())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "dots", "clusters", "distances", "totals"])


def _start(centroids: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().astype(np.int32).reshape(batch.num_rows, -1)
                yield _assigned(batch.column("id"), vectors, vectors @ centroids.T, centroids)

    return task


def _move(before: np.ndarray, after: np.ndarray):
    """Add to the kept dot products what the changed components of each centroid make."""
    change = after - before

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                vectors = np.frombuffer(batch.column("vectors")[row].as_py(), dtype=np.int32).reshape(len(ids), -1)
                dots = np.frombuffer(batch.column("dots")[row].as_py(), dtype=np.int64).reshape(len(ids), -1).copy()
                for cluster, moved in enumerate(change):
                    at = np.flatnonzero(moved)
                    if len(at):
                        dots[:, cluster] += vectors[:, at] @ moved[at]
                yield _assigned(ids, vectors, dots, after)

    return task


def _totals(state: DataFrame, clusters: int) -> list[list[int]]:
    """Count, distance and component sums of each cluster, added up exactly."""
    added = state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    found = {row.pos: int(row.total) for row in added.collect()}
    width = len(found) // clusters
    return [[found[cluster * width + at] for at in range(width)] for cluster in range(clusters)]


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    components: int = 64,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    A component ``x`` counts as the integer ``floor(1024 * x)``. The first centroids are
    the vectors whose ids have the smallest hashes with ``seed``. Each round assigns every
    vector to the nearest centroid, the first of equally near ones, and moves centroids to
    the floor of their vectors' mean; a centroid without vectors stays. ``distance`` is squared.

    Left out are vectors that are null, have another number of components, or have one
    that is null, not finite, or 131072 or more in size, whose distances 64 bits could not
    hold. Rows that repeat an id are vectors of their own. A vector with a null id is
    assigned but never a first centroid. With fewer vectors than clusters, each starts
    one. No usable vectors give an empty result.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * SCALE))
    sound = F.forall(F.col(vector_col).cast("array<double>"), lambda x: F.coalesce(F.abs(x) < _MOST // SCALE, F.lit(False)))
    usable = vectors.filter((F.size(vector_col) == components) & sound)
    usable = usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.filter("id IS NOT NULL").orderBy(order, "vector").limit(clusters).collect()
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([row.vector for row in first], dtype=np.int64)
    # kept by the executors, not written: what a lost one held is computed anew from the table
    state = usable.mapInArrow(_start(centroids), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
    totals = _totals(state, len(centroids))
    for _ in range(rounds):
        means = [[part // count for part in sums] if count else None for count, _, *sums in totals]
        moved = np.array([old if new is None else new for old, new in zip(centroids, means, strict=True)], dtype=np.int64)
        if (moved == centroids).all():
            break  # nothing can change any more
        earlier, state = state, state.mapInArrow(_move(centroids, moved), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        centroids, totals = moved, _totals(state, len(centroids))
        earlier.unpersist()
    inertia = [distance for _, distance, *_ in totals]
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]

    def of_cluster(values: list):
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    rows = state.select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("vec_id", "cluster", "distance")
    result = rows.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster(inertia).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
    result = written(result, "clusters")
    state.unpersist()
    return result
