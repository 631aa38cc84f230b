"""Link embedding vectors of high cosine through spherical-cap filters.

A filter is a direction, and a vector passes it if it lies close enough to it.
Directions are pairs of codewords, one for each half of the dimensions, so a
vector's filters are listed from two short score lists instead of one test for
each direction. Vectors that pass a common filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.graph import components, least_reached
from crashlake.llm.storage import stored

#: Codewords for either half; a filter is one of each.
CODEWORDS = 160
#: How far along a filter's direction a vector must reach, in standard deviations
#: of a random vector's reach. A vector passes about 60 of the 25,600 filters. Two
#: unrelated ones share 0.2 at most on average; of those with a cosine of 0.93, 98 % share one.
REACH = 2.8
#: Vectors of fewer dimensions all pass one filter, so that all pairs are compared:
#: too few directions differ there for filters to tell vectors apart.
LEAST_DIMENSIONS = 32
#: Vectors that share a filter are compared in blocks of about this size.
BLOCK = 1500
#: Names what is compared at once: two blocks of a filter, or one with itself.
GROUP = ["kind", "size", "filter", "one", "two"]


@lru_cache(maxsize=4)
def _codewords(size: int) -> np.ndarray:
    words = np.random.default_rng(size).standard_normal((CODEWORDS, size))
    return words / np.linalg.norm(words, axis=1, keepdims=True)


def passed_filters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters that vectors of length one pass, as pairs of a vector's row and a filter."""
    size = units.shape[1]
    if size < LEAST_DIMENSIONS:
        return np.arange(len(units)), np.zeros(len(units), np.int64)
    half = size // 2
    least = REACH / np.sqrt(half)
    one, two = units[:, :half] @ _codewords(half).T, units[:, half:] @ _codewords(size - half).T
    order = np.argsort(-two, axis=1)
    two = np.take_along_axis(two, order, axis=1)
    # Each first codeword goes down the sorted second ones for as long as both together reach far enough.
    row, first = np.nonzero(one + two[:, :1] >= least)
    passed = [(row, first * CODEWORDS + order[row, 0])]
    for rank in range(1, CODEWORDS):
        on = one[row, first] + two[row, rank] >= least
        row, first = row[on], first[on]
        if not len(row):
            break
        passed.append((row, first * CODEWORDS + order[row, rank]))
    return np.concatenate([x for x, _ in passed]), np.concatenate([x for _, x in passed])


def _units(column: pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    vectors = flat.to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            for first in range(0, len(part), 2000):
                rows = part.slice(first, 2000)
                vector, which = passed_filters(_units(rows.column("vector"), int(size)))
                yield pa.RecordBatch.from_arrays([rows.column("node").take(pa.array(vector)), pa.array(which.astype(np.int32))], ["node", "filter"])


def _share_earlier(units: np.ndarray, which: int) -> np.ndarray:
    """Which pairs of vectors pass a common filter before ``which``."""
    row, passed = passed_filters(units)
    row, passed = row[passed < which], passed[passed < which]
    filters, column, held = np.unique(passed, return_inverse=True, return_counts=True)
    common = held[column] > 1
    before = np.zeros((len(units), len(filters)), np.float32)
    before[row[common], column[common]] = 1
    before = before[:, held > 1]
    return before @ before.T > 0


def _linked(group: pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The vectors of a group that have links, how many, and the least vector that each one's links reach."""
    units = _units(group.column("vector"), group.column("size")[0].as_py())
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if group.column("one")[0] != group.column("two")[0]:
        block = group.column("block").to_numpy()
        linked &= block[:, None] != block[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    # A pair that shares several filters counts at the first of them.
    linked = linked[np.ix_(some, some)] & ~_share_earlier(units[some], group.column("filter")[0].as_py())
    nodes, copies = group.column("node").to_numpy()[some], group.column("copies").to_numpy()[some]
    return nodes, linked @ copies, nodes[least_reached(linked)]


def compared(least: float):
    """Compare the vectors of each group; rows come ordered by group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
            groups = (rows.slice(a, b - a) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b - a > 1)
            found = [x for x in (_linked(group, least) for group in groups) if x]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "links", "root"])

        held = None
        for batch in batches:
            rows = pa.concat_batches([held, batch]) if held else batch
            if not len(rows):
                continue
            keys = np.stack([rows.column(x).to_numpy() for x in GROUP])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            yield from links(rows, starts)
            # The last group may go on in the next batch.
            held = rows.slice(starts[-1])
        if held:
            yield from links(held, np.array([0, len(held)]))

    return compare


def vector_links(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Count each vector's links and name the group that links form.

    ``vectors``: ``vec_id``, ``embedding`` (an array of numbers) and ``label``; others
    are ignored. Two vectors are linked if their labels are equal and not null and their cosine is at
    least ``least``. Returns a row for each row: ``vec_id``, ``n_links``,
    ``component_id`` (the least ``vec_id`` of its group) and ``kept`` (whether that is
    its own). A vector that is null, empty or zero, or has a component that is null or not finite,
    has no links. Equal vectors of a label are compared as one; every link that a
    common filter shows is counted, none below ``least``.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"), F.xxhash64("label").alias("kind"), F.col("embedding").alias("vector"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = stored(nodes.withColumn("size", F.size("vector")), "vectors")
    filters = stored(nodes.mapInArrow(_filtered, "node long, filter int"), "filters").join(nodes.select("node", "kind", "size"), "node")
    bucket = GROUP[:3]
    blocks = filters.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Each block meets every other one and itself.
    placed = filters.join(blocks, bucket).withColumn("block", F.pmod("node", "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = placed.select(*bucket, "node", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    ready = meeting.join(nodes.select("node", "vector", "copies"), "node")
    found = stored(ready.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(compared(least), "node long, links long, root long"), "links")
    groups = components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
    placed = rows.select("vec_id", "node").join(known, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = placed.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return placed.join(first, "group", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
