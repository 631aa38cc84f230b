"""Find benchmark passages in documents through a positional inverted index.

The index holds where the words of benchmark items stand in documents. A window
of an item is looked up by its rarest word: each of that word's postings fixes
where the window would begin, and the lists of the other words, shifted by their
place in the item, are intersected with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm import text
from crashlake.llm.storage import stored

WINDOW = 10
#: Words are runs of digits, letters and everything beyond ASCII.
WORDS = text.byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: So many benchmark words are looked up in one pass over the documents.
BLOCK_WORDS = 2_000_000


def row_key() -> Column:
    """Names a document's row by its id and text, the same on every read."""
    return F.xxhash64("doc_id", "text")


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text.text_runs(batch.column("text")):
            words, firsts = text.word_hashes(data, offsets, WORDS)
            sizes = np.diff(firsts)
            item = np.repeat(np.arange(row, row + len(sizes)), sizes)
            place = np.arange(len(words)) - np.repeat(firsts[:-1], sizes)
            arrays = [batch.column("item").take(pa.array(item)), pa.array(place), pa.array(np.repeat(sizes, sizes)), pa.array(words.view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, ["item", "place", "size", "term"])


def item_words(benchmark: DataFrame) -> DataFrame:
    """Each word of each different item text: ``item``, ``place``, ``size`` (the item's words) and ``term``."""
    texts = benchmark.where("text is not null").select(F.xxhash64("text").alias("item"), "text").dropDuplicates(["item"])
    return texts.mapInArrow(_item_words, "item long, place long, size long, term long")


class Terms:
    """A set of word hashes that arrays are looked up in."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.unique(terms)
        self.some = np.zeros(1 << 16, bool)
        self.some[self.terms & 0xFFFF] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words in the set stand, and which of its terms they are."""
        at = np.flatnonzero(self.some[words & np.uint64(0xFFFF)])
        if not len(at) or not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        words = words[at].view(np.int64)
        index = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        same = self.terms[index] == words
        return at[same], index[same]


def _counted(terms: Terms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.terms), np.int64)
        for batch in batches:
            for _, data, offsets in text.text_runs(batch.column("text")):
                total += np.bincount(terms.find(text.word_hashes(data, offsets, WORDS)[0])[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms.terms[some]), pa.array(total[some])], ["term", "n"])

    return count


def _posted(terms: Terms, rare: Terms) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of ``terms`` that stand within a window's reach of a ``rare`` one."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text.text_runs(batch.column("text")):
                words, firsts = text.word_hashes(data, offsets, WORDS)
                anchors = rare.find(words)[0]
                near = np.zeros(len(words) + 1, np.int32)
                np.add.at(near, np.maximum(anchors - WINDOW + 1, 0), 1)
                np.add.at(near, np.minimum(anchors + WINDOW, len(words)), -1)
                around = np.flatnonzero(np.cumsum(near[:-1]))
                found, index = terms.find(words[around])
                at = around[found]
                starts = np.searchsorted(at, firsts)
                place = at - np.repeat(firsts[:-1], np.diff(starts))
                ends = pa.array(starts, pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms.terms[index], place)]
                size = len(firsts) - 1
                arrays = [batch.column("key").slice(row, size), batch.column("doc_id").slice(row, size), pa.array(np.diff(firsts)), *lists]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "doc_id", "n_words", "terms", "places"])

    return post


def _rarest(words: DataFrame, counts: DataFrame) -> DataFrame:
    """The terms by which windows are looked up: the one of each window that documents hold least."""
    reach = Window.partitionBy("item").orderBy("place").rowsBetween(0, WINDOW - 1)
    known = words.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    windows = known.withColumn("rarest", F.min(F.struct("n", "term")).over(reach))
    return windows.where(f"place <= greatest(size - {WINDOW}, 0)").select("rarest.term").distinct()


def _array(terms: DataFrame) -> np.ndarray:
    return terms.toArrow().column(0).to_numpy()


def phrase_matches(docs: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches of documents that repeat at least a window of an item.

    Returns the index (a row for each document) and the matches: ``key`` of the
    document, ``item``, ``first`` (the place of its first word) and ``length``.
    """
    terms = Terms(_array(words.select("term").distinct()))
    read = docs.select(row_key().alias("key"), "doc_id", "text")
    counts = read.mapInArrow(_counted(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rare = Terms(_array(_rarest(words, counts)))
    kind = dict(docs.dtypes)["doc_id"]
    index = stored(read.mapInArrow(_posted(terms, rare), f"key long, doc_id {kind}, n_words long, terms array<long>, places array<long>"), "postings")

    lists = index.where("size(terms) > 0").select("key", "terms", "places").dropDuplicates(["key"])
    postings = lists.select("key", F.explode(F.arrays_zip("terms", "places")).alias("x")).select("key", F.col("x.terms").alias("term"), F.col("x.places").alias("at"))
    anchors = words.join(docs.sparkSession.createDataFrame(pa.table({"term": rare.terms})), "term")
    begins = postings.join(anchors, "term").select("key", "item", (F.col("at") - F.col("place")).alias("begin")).distinct()
    shifted = postings.join(begins, "key").withColumn("place", F.col("at") - F.col("begin"))
    met = shifted.join(words, ["item", "place", "term"])
    run = Window.partitionBy("key", "item", "begin").orderBy("place")
    runs = met.withColumn("run", F.col("place") - F.row_number().over(run)).groupBy("key", "item", "begin", "run", "size")
    matches = runs.agg(F.min("at").alias("first"), F.count("*").alias("length")).where(f"length >= least(size, {WINDOW})")
    return index, matches.select("key", "item", "first", "length")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document, which words lie in passages of benchmark items, and of which items.

    ``docs``: ``doc_id`` and ``text``; ``benchmark``: ``item_id`` and ``text``; other
    columns are ignored. A passage is ten consecutive words of an item, or all of
    a shorter one. Returns for each row ``doc_id``, ``key`` (see ``row_key``),
    ``n_words``, ``n_hit`` and ``item_ids``, sorted as strings. A null or empty text has no
    words; an item without words or id matches nothing.
    """
    words = stored(item_words(benchmark), "items")
    blocks = -(-words.count() // BLOCK_WORDS) or 1
    parts = [phrase_matches(docs, words.where(F.pmod("item", F.lit(blocks)) == i)) for i in range(blocks)]
    matches = parts[0][1]
    for _, more in parts[1:]:
        matches = matches.union(more)
    matches = stored(matches, "matches")
    hit = matches.select("key", F.explode(F.sequence("first", F.col("first") + F.col("length") - 1)).alias("at")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    names = benchmark.where("item_id is not null").select(F.xxhash64("text").alias("item"), F.col("item_id").cast("string").alias("name")).distinct()
    items = matches.select("key", "item").distinct().join(names, "item").groupBy("key").agg(F.array_sort(F.collect_set("name")).alias("item_ids"))
    found = hit.join(items, "key", "left")
    return parts[0][0].select("key", "doc_id", "n_words").join(found, "key", "left").select(
        "doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out the documents that repeat a passage of the benchmark; keep all columns of the others."""
    hit = benchmark_overlap(docs, benchmark).where("n_hit > 0").select("key").distinct()
    return docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(hit, "key", "left_anti").select("row.*")
