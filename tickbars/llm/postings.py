"""Inverted lists over hashed keys, shuffled as array columns.

A posting says that a document holds a key (a hashed word run). Tasks that read
the corpus deal their postings out to buckets by key, one row of arrays per
bucket and batch, so the shuffle moves a few large rows instead of one row for
each posting; the task that gets a bucket sees all postings of its keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSTINGS_PER_BUCKET = 500_000


def bucket_count(postings: int) -> int:
    """Buckets for about this many postings: as many as keep each one small."""
    return max(16, postings // POSTINGS_PER_BUCKET)


def text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]


def dealt(bucket: np.ndarray, settled: bool, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Postings as one row per bucket: ``bucket, settled`` and an array of each column.

    ``settled`` marks postings whose outcome is known already. They only need to
    reach some bucket, so they may be dealt by document instead of by key, which
    keeps a very frequent key from filling one bucket.
    """
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    begin = np.flatnonzero(np.diff(ordered, prepend=-1))
    offsets = pa.array(np.append(begin, len(order)).astype(np.int32))
    arrays = [pa.array(ordered[begin].astype(np.int32)), pa.array(np.full(len(begin), settled))]
    arrays += [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", "settled", *columns])


def gathered(rows: pa.Table, name: str) -> np.ndarray:
    """All values of one array column of a bucket's rows."""
    parts = [chunk.flatten() for chunk in rows.column(name).chunks]
    return np.concatenate([part.to_numpy(zero_copy_only=False) for part in parts]) if parts else np.empty(0, np.int64)
