"""Group documents that share most of their word shingles.

MinHash with tensored banding: two small collections of keys are made from a
document's minimum hashes, and each pair of one key from either collection
names a table cell. ``n`` keys a side thus give ``n * n`` tables from ``2 * n``
keys. Documents that meet in a cell are candidates; only pairs whose full
shingle sets are similar enough become links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm import text
from crashlake.llm.graph import components, least_reached
from crashlake.llm.storage import stored

SHINGLE_WORDS = 5
#: Keys on either side, and minimum hashes in each key. A pair at the similarity
#: of 0.75 misses all 144 tables with a probability of 1 in 10,000.
SIDE_KEYS = 12
KEY_HASHES = 2
#: Sets that share a key are compared in blocks of about this size.
BLOCK = 1000


def row_key() -> Column:
    """Names a document's row by its id and text, the same on every read."""
    return F.xxhash64("doc_id", "text")


def _profiles(batches: Iterator[pa.RecordBatch], with_sets: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document: its set's size and fingerprint, then its keys or the whole set."""
    factors = text.seeds(2 * SIDE_KEYS * KEY_HASHES, 3000)
    for batch in batches:
        for row, data, offsets in text.text_runs(batch.column("text")):
            hashes, firsts = text.shingle_hashes(*text.word_hashes(data, offsets), SHINGLE_WORDS)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            for first, last in zip(firsts[:-1], firsts[1:], strict=True):
                hashes[first:last].sort()
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[new], owner[new]
            firsts = np.searchsorted(owner, np.arange(len(offsets)))
            sizes = np.diff(firsts)
            some = sizes > 0
            prints = np.zeros(len(sizes), np.uint64)
            if len(hashes):
                prints[some] = text.mix(np.add.reduceat(text.mix(hashes ^ factors[0]), firsts[:-1][some]) + sizes[some].astype(np.uint64))
            columns = {"n_shingles": pa.array(sizes, pa.int64()), "print": pa.array(prints.view(np.int64))}
            if with_sets:
                columns["shingles"] = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(hashes.view(np.int64)))
            else:
                keys = np.zeros((len(sizes), 2 * SIDE_KEYS), np.uint64)
                for i, factor in enumerate(factors if len(hashes) else ()):
                    least = text.minima((hashes ^ (factor >> np.uint64(7))) * factor, firsts)
                    keys[some, i // KEY_HASHES] = text.mix(keys[some, i // KEY_HASHES] ^ least) + np.uint64(i)
                ends = np.concatenate([[0], np.cumsum(some * 2 * SIDE_KEYS)])
                columns["keys"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[some].ravel().view(np.int64)))
            kept = batch.slice(row, len(sizes)).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns.values()], [*kept.schema.names, *columns])


def profiles(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles``, ``print`` (equal for equal sets) and the 24 ``keys`` of each row."""
    schema = "key long, doc_id long, n_shingles long, print long, keys array<long>"
    return docs.select(row_key().alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _profiles(x, False), schema)


def shared_keys(sets: DataFrame) -> DataFrame:
    """The keys of each set that other sets have too: ``print``, ``left``, ``right`` and ``support``.

    ``support`` tells how often a set's keys are those of others. Sets without a common key
    on both sides are left out: they meet nothing in any table.
    """
    keys = sets.select("print", F.posexplode("keys").alias("place", "key"))
    common = keys.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1")
    sides = keys.join(common, ["place", "key"]).groupBy("print").agg(
        F.collect_list(F.when(F.col("place") < SIDE_KEYS, F.col("key"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= SIDE_KEYS, F.col("key"))).alias("right"),
        F.sum("n").alias("support"),
    )
    return sides.where("size(left) > 0 and size(right) > 0")


def shared_cells(keys: DataFrame) -> DataFrame:
    """The table cells (``cell``, ``print``, ``support``) that pairs of common keys name."""
    pairs = keys.select("print", "support", "right", F.explode("left").alias("one")).select("print", "support", "one", F.explode("right").alias("two"))
    return pairs.select(F.xxhash64("one", "two").alias("cell"), "print", "support")


def common_counts(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many shingles each two of ``count`` sets have in common, as a matrix.

    Shingles that many sets hold are counted by a matrix product, the others pair by pair.
    """
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    held = np.diff(np.append(starts, len(shingles)))
    which = np.repeat(np.arange(len(starts)), held)
    often = held > max(count // 32, 8)
    total = np.zeros((count, count), np.float32)
    columns = np.cumsum(often) - 1
    for first in range(0, int(often.sum()), 2048):
        some = often[which] & (columns[which] >= first) & (columns[which] < first + 2048)
        has = np.zeros((count, min(2048, int(often.sum()) - first)), np.float32)
        has[owner[some], columns[which[some]] - first] = 1
        total += has @ has.T
    which, owner = which[~often[which]], owner[~often[which]]
    pairs, step = [np.zeros(0, np.int64)], 1
    while len(same := np.flatnonzero(which[step:] == which[:-step])):
        pairs.append(owner[same] * count + owner[same + step])
        step += 1
    rest = np.bincount(np.concatenate(pairs), minlength=count * count).reshape(count, count)
    return total + rest + rest.T


def _compared(percent: int):
    """Link the sets of one key, or of two blocks of them, and name the least print that each reaches."""

    def compare(table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy()
        lists = table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        common = common_counts(lists.flatten().to_numpy(), np.repeat(np.arange(len(prints)), sizes), len(prints))
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        return pa.table({"a": prints, "b": prints[least_reached(linked)]})

    return compare


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (``a``, ``b``), those whose whole sets are similar enough."""
    one = sets.select(F.col("print").alias("b"), F.col("shingles").alias("of_b"))
    two = sets.select(F.col("print").alias("a"), F.col("shingles").alias("of_a"))
    both = pairs.join(one, "b").join(two, "a").select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return both.where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("total") - F.col("common"))).select("a", "b")


def _sized(pairs: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose sizes alone rule the similarity out."""
    return pairs.where(F.lit(100) * F.least("size_a", "size_b") >= F.lit(percent) * F.greatest("size_a", "size_b")).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Find each document's group of near duplicates.

    ``docs``: columns ``doc_id`` (an integer) and ``text``; others are ignored.
    Two documents are linked if ``percent`` of their joint set of five-word shingles
    is common to both. Returns, for each row, ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` of the group that links form),
    ``kept`` (whether that is its own) and ``key`` (see ``row_key``). A
    text without words has an empty set and no link, like a null text. Rows with a
    null ``doc_id`` can belong to groups but never name them, unless
    no other row does.

    Equal sets count as one. In each cell every set is compared with the one that
    most others resemble; sets that stay in different groups although they share a
    key are then compared with each other.
    """
    rows = stored(profiles(docs), "profiles")
    sets = rows.where("n_shingles > 0").groupBy("print").agg(F.min("key").alias("key"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size"))
    keys = stored(shared_keys(sets), "keys")
    cells = shared_cells(keys)
    hubs = cells.groupBy("cell").agg(F.max_by("print", F.struct("support", "print")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    sizes = sets.select("print", "size")
    stars = cells.join(hubs, "cell").where("print <> hub").select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stored(stars, "stars")
    met = stars.select("a").union(stars.select("b")).distinct().select(F.col("a").alias("print"))
    chosen = sets.join(met, "print").select("key").distinct()
    texts = docs.select(row_key().alias("key"), F.lit(0).cast("long").alias("doc_id"), "text").join(chosen, "key").dropDuplicates(["key"])
    full = stored(texts.mapInArrow(lambda x: _profiles(x, True), "key long, doc_id long, n_shingles long, print long, shingles array<long>"), "sets")

    def with_sizes(pairs: DataFrame) -> DataFrame:
        return pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")

    links = stored(similar_pairs(_sized(with_sizes(stars), percent), full, percent), "links")
    groups = components(links)
    # Sets that share a left key but no group yet are all compared, in blocks of limited size.
    named = keys.select("print", F.explode("left").alias("key")).join(groups.withColumnRenamed("node", "print"), "print", "left")
    named = named.select("key", "print", F.coalesce("component", "print").alias("group"))
    mixed = named.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("n > 2 and low <> high")
    blocks = mixed.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = named.join(blocks, "key").withColumn("block", F.pmod("print", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", "print", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    more = dealt.join(full.select("print", "shingles"), "print").groupBy("key", "one", "two").applyInArrow(_compared(percent), "a long, b long")
    groups = components(links.union(stored(more.where("a <> b").distinct(), "more")))

    placed = rows.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("group", F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("print"))))
    least = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"), "key", "group",
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keep one document of each group, the one with the least id, with all its columns.

    Documents without words are all kept. Of rows that repeat both id and text,
    one stays.
    """
    found = near_duplicates(docs, percent)
    least = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    chosen = found.where("group is not null").groupBy("group").agg(F.min_by("key", least).alias("_key")).select("_key")
    alone = found.where("group is null").select(F.col("key").alias("_key"))
    kept = docs.withColumn("_key", row_key()).join(chosen.union(alone).distinct(), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)
