"""Remove passages that documents repeat, by a run-length index.

Two equal passages share the least hash of the short strings in them. So each
text is cut into segments of passages with the same least hash, and only
segments with the same hash have to be compared. Segments that are equal as a whole are
repeats. The different ones go, by hash, into collections for which a
Burrows-Wheeler transform is built. Its runs matter alone: where
a run ends, the neighbours' common length is measured, and the matches of all
other positions follow from these samples.

A short string that very many documents hold, each with other text around it, gives more
different segments than one collection can take. Their passages are counted by
hash instead, which any number of machines can share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm import text
from crashlake.llm.storage import stored

LENGTH = 400
#: Length of the short strings whose least hash deals out the passages.
ANCHOR = 128
#: A segment holds at most so many passages; the index tells texts of such segments apart.
MOST_STARTS = 600
DEPTH = 1024
#: Bytes of different segments that one index holds, on average.
INDEX_BYTES = 3 << 20
#: Different segments with the same least hash go into an index if they hold at most so many bytes.
GROUP_BYTES = 1 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut a text's passages into segments.

    Returns for each segment the least hash, the hash of its bytes, its first
    byte, its length, and whether passages may repeat within it.
    """
    width = LENGTH - ANCHOR + 1
    up, down = text.powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    strings = text.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    least = _least(strings, width)
    # Strings that are the least of some passage, and those found again so near that their passages adjoin.
    low = ~_least(~np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width)
    anchors = np.flatnonzero(low == strings)
    again = (strings[anchors[1:]] == strings[anchors[:-1]]) & (np.diff(anchors) <= width)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    doubtful = np.zeros(len(starts), bool)
    doubtful[np.searchsorted(starts, np.minimum(anchors[:-1][again], len(least) - 1), "right") - 1] = True
    parts = -(-counts // MOST_STARTS)
    if parts.max() > 1:
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        doubtful = np.repeat(doubtful | (parts > 1), parts)
        starts, counts = np.repeat(starts, parts) + place * MOST_STARTS, np.minimum(np.repeat(counts, parts) - place * MOST_STARTS, MOST_STARTS)
    sizes = counts + LENGTH - 1
    whole = text.mix((sums[starts + sizes] - sums[starts]) * down[starts] + sizes.astype(np.uint64))
    return least[starts].view(np.int64), whole.view(np.int64), starts, sizes, doubtful


_BYTES = text.seeds(256, 5000)


def _segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text.text_runs(batch.column("text")):
            found, owner = [], []
            for i in np.flatnonzero(np.diff(offsets) >= LENGTH):
                found.append(segments(data[offsets[i] : offsets[i + 1]]))
                owner.append(np.full(len(found[-1][0]), row + i))
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(np.concatenate(owner))), *columns], ["key", "least", "whole", "start", "size", "doubtful"])


def repeated_spans(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of at least ``length`` bytes that a collection repeats begin and end.

    ``data`` holds texts of fewer than ``DEPTH`` bytes, each with a byte 255 after it at
    ``ends``. The spans cover every byte of such strings.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + size]
    span, ranks = 8, []
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(size, np.int32)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        ranks.append((span, rank))
        if span >= DEPTH or rank[order[-1]] == size - 1:
            break
        later = np.zeros(size, np.uint64)
        later[: max(size - span, 0)] = rank[span:].astype(np.uint64) + np.uint64(1)
        keys = rank.astype(np.uint64) << np.uint64(32) | later
        span *= 2
    # The transform is the byte before each suffix; texts' first bytes end a run.
    before = np.concatenate([[255], data[:-1]])[order]
    ended = (before[1:] != before[:-1]) | (before[1:] == 255)
    one, two = order[:-1][ended], order[1:][ended]
    common = np.zeros(len(one), np.int64)
    for span, rank in reversed(ranks):
        a, b = one + common, two + common
        inside = (a < size) & (b < size)
        same = inside & (rank[np.minimum(a, size - 1)] == rank[np.minimum(b, size - 1)])
        common += np.where(same, span, 0)
    for _ in range(7):
        a, b = one + common, two + common
        inside = (a < size) & (b < size)
        common += inside & (data[np.minimum(a, size - 1)] == data[np.minimum(b, size - 1)])
    begin, reach = np.concatenate([one, two]), np.concatenate([common, common])
    stop = np.minimum(begin + reach, ends[np.searchsorted(ends, begin)])
    long = stop - begin >= length
    return begin[long], stop[long]


def merged(begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(stop[order]) if len(stop) else stop
    new = np.concatenate([[True], begin[1:] > reach[:-1]]) if len(begin) else np.zeros(0, bool)
    last = np.append(np.flatnonzero(new)[1:] - 1, len(begin) - 1) if len(begin) else np.zeros(0, np.int64)
    return begin[new], reach[last]


def _indexed(table: pa.Table) -> pa.Table:
    """The repeated spans of each segment of a collection, from the segment's start."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("bytes")]
    data = np.concatenate([y for x in parts for y in (x, np.array([255], np.uint8))])
    ends = np.cumsum([len(x) + 1 for x in parts]) - 1
    begin, stop = merged(*repeated_spans(data, ends, LENGTH))
    which = np.searchsorted(ends, begin)
    first = np.concatenate([[0], ends[:-1] + 1])[which]
    rows = pa.array(which)
    return pa.table({"least": table.column("least").take(rows), "whole": table.column("whole").take(rows), "from": begin - first, "to": stop - first})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each passage of each segment, and where in the segment it begins."""
    for batch in batches:
        for row in range(0, len(batch), 500):
            parts = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("bytes").slice(row, 500)]
            data, offsets = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            up, down = text.powers(1 << max(21, int(len(data)).bit_length()))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
            counts = np.diff(offsets) - LENGTH + 1
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(offsets[:-1], counts) + place
            passage = text.mix((sums[starts + LENGTH] - sums[starts]) * down[starts]).view(np.int64)
            rows = pa.array(np.repeat(np.arange(row, row + len(counts)), counts))
            yield pa.RecordBatch.from_arrays([batch.column("least").take(rows), batch.column("whole").take(rows), pa.array(place), pa.array(passage)], ["least", "whole", "from", "passage"])


def counted_spans(pieces: DataFrame) -> DataFrame:
    """The repeated spans of segments, as from an index, by counting equal passages."""
    passages = pieces.select("least", "whole", "bytes").mapInArrow(_passages, "least long, whole long, from long, passage long")
    often = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    order = Window.partitionBy("least", "whole").orderBy("from")
    runs = passages.join(often, "passage").withColumn("run", F.col("from") - F.row_number().over(order))
    return runs.groupBy("least", "whole", "run").agg(F.min("from").alias("from"), (F.max("from") + LENGTH).alias("to")).drop("run")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            part = batch.slice(first, 200)
            kept, sizes, removed, spans = [], [], [], []
            for value, found in zip(part.column("text"), part.column("spans"), strict=True):
                data = (value.as_py() or "").encode()
                flat = found.values.flatten() if found.is_valid else [np.zeros(0, np.int64)] * 2
                begin, stop = merged(*(np.asarray(x) for x in flat))
                edges = [0, *np.stack([begin, stop], 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(begin))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (sizes, removed, spans)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte of a 400-byte string that also starts anywhere else.

    ``docs``: ``doc_id`` and ``text``; others are ignored. Texts are UTF-8 bytes; a null text counts as empty.
    All copies go, the first one too. Matches don't cross documents but may
    overlap and lie in the same one. Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept``, the bytes left. Texts of fewer than 400 bytes stay.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    found = stored(rows.select("key", "text").mapInArrow(_segmented, "key long, least long, whole long, start long, size long, doubtful boolean"), "segments")
    kinds = found.groupBy("least", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("at"), F.max("size").alias("size"), F.max("doubtful").alias("doubtful"))
    kinds = stored(kinds, "kinds")
    shared = kinds.groupBy("least").agg(F.count("*").alias("different"), F.max("doubtful").alias("any"), F.sum("size").alias("bytes")).where("different > 1 or any")
    unsure = kinds.join(shared.select("least", (F.col("bytes") > GROUP_BYTES).alias("large")), "least").select("least", "whole", "at.key", "at.start", "size", "large")
    total = {x["large"]: x["size"] for x in unsure.groupBy("large").agg(F.sum("size").alias("size")).collect()}
    texts = rows.select("key", F.col("text").cast("binary").alias("text")).join(unsure, "key")
    pieces = texts.select("least", "whole", "large", F.expr("substring(text, cast(start + 1 as int), cast(size as int))").alias("bytes")).dropDuplicates(["least", "whole"])
    if True in total:
        pieces = stored(pieces, "pieces")
    placed = pieces.where("not large").withColumn("index", F.pmod(F.xxhash64("least"), F.lit(total.get(False, 0) // INDEX_BYTES + 1)))
    inner = placed.groupBy("index").applyInArrow(_indexed, "least long, whole long, from long, to long")
    if True in total:
        inner = inner.union(counted_spans(pieces.where("large")))
    inner = stored(inner, "inner")
    copied = kinds.where("n > 1").select("least", "whole", F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    spans = found.select("key", "least", "whole", "start").join(copied.union(inner), ["least", "whole"])
    spans = spans.groupBy("key").agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("spans"))
    return rows.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
