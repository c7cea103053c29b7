"""Exact near-duplicate join on word shingles by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold. Such a pair must share at least T shingles, where T
follows from the set sizes. As in DivideSkip, each document's lists are divided:
its ``T - OCCURRENCES`` longest lists are skipped and the short ones merged. A linked
pair must meet in at least ``OCCURRENCES`` short lists, so the merge counts the lists
in which two documents meet and drops pairs with fewer. Whether the others reach
the required overlap is then found by binary probes of their sorted shingle sets.

Groups of near copies are not expanded into all their pairs. Each inverted list
is first merged for its smallest document alone; only documents of one list that
are still in different components are compared after that. Every link between
documents of different components is found, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm import words as w
from tickbars.llm.components import components
from tickbars.llm.postings import bucket_count, dealt, gathered
from tickbars.llm.tables import flag_possible, key_filter, without_ids, written

SHINGLE_WORDS = 5
PERCENT = 75
OCCURRENCES = 3  # short lists in which the sets of a pair must meet, unless they need to share fewer shingles
FREQUENT = 32  # shingles in at least so many documents count as long lists
MOST_FREQUENT = 1 << 22  # there are never more long lists than this
_COUNT_AT_ONCE = 4_000_000

_SETS = "doc_id bigint, n_shingles bigint, signature bigint, sketch array<bigint>, shingle bigint, docs bigint"
_LISTED = "bucket int, settled boolean, shingles array<bigint>, docs array<bigint>, sizes array<int>, places array<int>"
_LISTS = "shingle bigint, doc_id bigint, size int, place int, pivot bigint, pivot_size int"


def _shingles(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = w.split_words(part.column("text"))
    return w.shingle_sets(words, w.hash_words(words, lower=True), SHINGLE_WORDS)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, signature and sketch of every document's set; then counts of shared shingles."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("signature", pa.int64())]
        + [("sketch", pa.list_(pa.int64())), ("shingle", pa.int64()), ("docs", pa.int64())]
    )

    def shared(seen: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        values, counts = values[counts > 1], counts[counts > 1]
        empty = [pa.nulls(len(values), field.type) for field in schema][:4]
        return pa.RecordBatch.from_arrays([*empty, pa.array(_signed(values)), pa.array(counts)], schema=schema)

    seen: list[np.ndarray] = []
    for batch in batches:
        for part in w.slices(batch, "text"):
            values, owner = _shingles(part)
            rows = part.num_rows
            sizes = np.bincount(owner, minlength=rows)
            total = np.concatenate([[0], np.cumsum(w.mix(values + np.uint64(1)), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            # two to four bits for each shingle, in whole 64-bit words
            width = 64 << np.ceil(np.log2(np.maximum(sizes, 1) / 32)).clip(0).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(width)])
            cell = begin[owner] + (values & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
            bits = np.bincount(cell, minlength=begin[-1])
            sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
            offsets = (begin // 64).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array(_signed(total[ends] - total[ends - sizes])),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketch)),
                    pa.nulls(rows, pa.int64()),
                    pa.nulls(rows, pa.int64()),
                ],
                schema=schema,
            )
            seen.append(values)
            if sum(map(len, seen)) > _COUNT_AT_ONCE:
                yield shared(seen)
                seen = []
    if seen:
        yield shared(seen)


def _list_rarest(frequent: np.ndarray, buckets: int):
    """Postings of the rarest ``n - T + OCCURRENCES`` shingles of every document."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                values, owner = _shingles(part)
                if not len(values):
                    continue
                long = np.zeros(len(values), dtype=bool)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                    long = frequent[at] == values
                sizes = np.bincount(owner, minlength=part.num_rows)
                first = np.cumsum(sizes) - sizes
                before = np.cumsum(long) - long  # long lists up to here, in all documents
                longs = before - before[first[owner]]
                shorts = np.bincount(owner, weights=~long, minlength=part.num_rows).astype(np.int64)
                place = np.where(long, shorts[owner] + longs, np.arange(len(values)) - first[owner] - longs)
                required = -(-PERCENT * sizes // 100)
                listed = place < (sizes - required + OCCURRENCES)[owner]
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                for settled in (False, True):
                    take = np.flatnonzero(listed & (long == settled))
                    if not len(take):
                        continue
                    docs, shingles = ids[owner[take]], values[take]
                    key = w.mix(docs.astype(np.uint64)) if settled else shingles
                    yield dealt(
                        (key % np.uint64(buckets)).astype(np.int64),
                        settled,
                        {
                            "shingles": _signed(shingles),
                            "docs": docs,
                            "sizes": sizes[owner[take]].astype(np.int32),
                            "places": place[take].astype(np.int32),
                        },
                    )

    return task


def _merge_lists(rows: pa.Table) -> pa.Table:
    """Postings of the shingles that several documents of similar size list."""
    settled = rows.column("settled").to_numpy()
    out = []
    for known in (False, True):
        part = rows.filter(pa.array(settled == known))
        shingles, docs, sizes, places = (gathered(part, c) for c in ("shingles", "docs", "sizes", "places"))
        pivot = pivot_size = pa.nulls(len(docs), pa.int64())
        if not known and len(docs):
            # in order of size, a document that fits any other of the list fits a neighbour
            order = np.lexsort((sizes, shingles))
            size = sizes[order].astype(np.int64)
            fits = (shingles[order][1:] == shingles[order][:-1]) & (100 * size[:-1] >= PERCENT * size[1:])
            keep = order[np.append(fits, False) | np.insert(fits, 0, False)]
            keep = keep[np.lexsort((docs[keep], shingles[keep]))]
            shingles, docs, sizes, places = (x[keep] for x in (shingles, docs, sizes, places))
            begin = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])) if len(keep) else keep
            length = np.diff(np.append(begin, len(keep)))
            pivot, pivot_size = np.repeat(docs[begin], length), np.repeat(sizes[begin], length)
        out.append(
            pa.table(
                {
                    "shingle": pa.array(shingles, pa.int64()),
                    "doc_id": pa.array(docs, pa.int64()),
                    "size": pa.array(sizes.astype(np.int32)),
                    "place": pa.array(places.astype(np.int32)),
                    "pivot": pa.array(pivot).cast(pa.int64()),
                    "pivot_size": pa.array(pivot_size).cast(pa.int32()),
                }
            )
        )
    return pa.concat_tables(out)


def _sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch, "text"):
            values, owner = _shingles(part)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))])
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(_signed(values)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets reach the required overlap."""
    for batch in batches:
        keep = []
        for small, large in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            small, large = (x.values.to_numpy().view(np.uint64) for x in (small, large))
            if len(small) > len(large):
                small, large = large, small
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int(np.count_nonzero(large[at] == small))
            keep.append(100 * common >= PERCENT * (len(small) + len(large) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _fits(size_a: str, size_b: str) -> str:
    """Sizes so different cannot reach the threshold."""
    return f"100 * least({size_a}, {size_b}) >= {PERCENT} * greatest({size_a}, {size_b})"


def _meeting(pairs: DataFrame) -> DataFrame:
    """Of ``(a, b, sizes)``, one row for each list in which a pair meets, the pairs that meet often enough.

    ``sizes`` is the sum of both set sizes. Rows that repeat an id may have several; the smallest counts.
    """
    return (
        pairs.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("lists"), F.min("sizes").alias("sizes"))
        .filter(f"lists >= {OCCURRENCES} OR {100 + PERCENT} * lists >= {PERCENT} * sizes")
        .select("a", "b")
    )


def _folded(sketch: str, other: str) -> Column:
    """The sketch, at half its width if it is wider than the other one."""
    half = (F.size(sketch) / 2).cast("int")
    halves = F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half)
    folded = F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), folded).otherwise(F.col(sketch))


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose similarity reaches the threshold.

    Sketches hold the parity of the shingles that fall on each of their bits, so
    two sets differ in at least as many shingles as their sketches do in bits. The
    sizes of a pair are so near that one sketch is at most twice as wide.
    """
    sketches = sets.select("doc_id", "n_shingles", "sketch")
    near = (
        pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a")
        .join(sketches.toDF("b", "n_b", "sketch_b"), "b")
        .withColumn("sketch_a", _folded("sketch_a", "sketch_b"))
        .withColumn("sketch_b", _folded("sketch_b", "sketch_a"))
        .withColumn("differing", F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))))
        .withColumn("apart", F.aggregate("differing", F.lit(0), lambda total, bits: total + bits))
        .filter(f"{100 + PERCENT} * apart <= {100 - PERCENT} * (n_a + n_b)")
        .select("a", "b")
    )
    near = written(near, "jaccard-candidates")
    ids = near.select(F.col("a").alias("doc_id")).union(near.select("b"))
    possible = flag_possible(docs, F.col("doc_id"), key_filter(ids), "_maybe").filter("_maybe")
    full = possible.select("doc_id", "text").mapInArrow(w.frugal(_sorted_sets), "doc_id bigint, shingles array<bigint>")
    full = written(full, "jaccard-sets")
    return (
        near.join(full.toDF("a", "set_a"), "a")
        .join(full.toDF("b", "set_b"), "b")
        .mapInArrow(w.frugal(_probe), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest id that a chain of links reaches. Documents
    without words have no shingles and link with nothing; a text of fewer words
    than a shingle is one shingle. Ids must be integers. Rows with a null id keep a
    null component; rows that repeat an id share a component. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = written(docs.mapInArrow(w.frugal(_describe), _SETS), "jaccard-described")
    sets = described.filter("n_shingles IS NOT NULL").drop("shingle", "docs")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    frequent = (
        described.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= max(FREQUENT, -(-total // MOST_FREQUENT)))
        .select("shingle")
        .toPandas()["shingle"]
    )
    frequent = np.sort(frequent.to_numpy(dtype=np.int64).view(np.uint64))

    # equal sets are one class; its smallest document stands for all
    classes = (
        sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "signature")
        .agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("members"))
    )
    shared = classes.filter("members > 1").drop("members")
    copies = sets.join(shared, ["n_shingles", "signature"]).filter("doc_id != head").select("doc_id", "head")
    copies = written(copies, "jaccard-copies")
    heads = without_ids(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"), copies.select("doc_id"))

    buckets = bucket_count(total * (100 - PERCENT) // 100)
    listed = heads.mapInArrow(w.frugal(_list_rarest(frequent, buckets)), _LISTED)
    lists = written(listed.groupBy("bucket").applyInArrow(_merge_lists, _LISTS), "jaccard-lists")

    long_pivots = (
        lists.filter("pivot IS NULL")
        .groupBy("shingle")
        .agg(F.min(F.struct("doc_id", "size")).alias("p"))
        .select("shingle", F.col("p.doc_id").alias("pivot"), F.col("p.size").alias("pivot_size"))
    )
    long = lists.filter("pivot IS NULL").drop("pivot", "pivot_size").join(long_pivots, "shingle")
    stars = (
        lists.filter("pivot IS NOT NULL")
        .unionByName(long)
        .filter("doc_id != pivot AND " + _fits("size", "pivot_size"))
        .selectExpr("pivot AS a", "doc_id AS b", "size + pivot_size AS sizes")
    )
    links = written(_linked(_meeting(stars), heads, sets), "jaccard-links")
    joined = written(components(links), "jaccard-components")

    # documents of one list that are still apart, joined from the smaller set to the larger
    places = lists.drop("pivot", "pivot_size").join(
        joined.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left"
    )
    places = places.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = places.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    apart = written(places.join(mixed.select("shingle"), "shingle"), "jaccard-apart")
    # a set can share no more than its first common shingles and what follows the last of them,
    # and must share this much with any larger one
    earlier = OCCURRENCES - 1
    smaller = apart.filter(f"{100 + PERCENT} * (size - place + {earlier}) >= {2 * PERCENT} * size")
    left, right = smaller.alias("l"), apart.alias("r")
    # the same for both sets of a pair
    reachable = f"least(l.size - l.place, r.size - r.place) + {earlier}"
    enough = f"{100 + PERCENT} * ({reachable}) >= {PERCENT} * (l.size + r.size)"
    pairs = (
        left.join(right, F.col("l.shingle") == F.col("r.shingle"))
        .filter("(l.size < r.size OR l.size = r.size AND l.doc_id < r.doc_id) AND l.component != r.component")
        .filter(_fits("l.size", "r.size"))
        .filter(enough)
        .selectExpr("l.doc_id AS a", "r.doc_id AS b", "l.size + r.size AS sizes")
    )
    late = written(_linked(_meeting(pairs), heads, sets), "jaccard-links")
    every = links.unionByName(late).unionByName(copies.select(F.col("head").alias("a"), F.col("doc_id").alias("b")))
    labels = components(every).toDF("doc_id", "component_id")
    return (
        sets.select("doc_id", "n_shingles")
        .join(labels, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the smallest id."""
    found = near_duplicates(docs, id_col, text_col).filter("doc_id != component_id")
    return without_ids(docs, found.select(F.col("doc_id").alias(id_col)), id_col)
