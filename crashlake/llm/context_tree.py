"""Score texts with a context tree over bytes.

Each byte is eight binary decisions. For a decision, every depth of context (the
last few bytes, fewer, none) has a Krichevsky-Trofimov estimate from the training
texts, and context-tree weighting mixes them: a node's own estimate weighs as
much as it explained its data better than its longer contexts did. The code
length of a text follows from the probabilities of all its bytes.

Texts are packed into blocks. A block asks for the probabilities of the byte
strings and the counts of the words that it holds, so neither the tree nor the
word counts ever have to fit into one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm import text
from crashlake.llm.storage import stored

#: Bytes of context; six at most, so that a string of one more fits a number with a bit to spare.
DEPTH = 5
#: Ends each text; no UTF-8 text holds this byte.
END = 0xFF
BLOCK_BYTES = 28 << 20
#: After so many numbers, a counter adds up those that are equal.
MERGED_NUMBERS = 250_000
#: So many bytes of text are numbered at once; each takes some 60 bytes meanwhile.
RUN_BYTES = 1 << 18
#: About so many strings are mixed at once; each takes some 200 bytes meanwhile.
CHUNK_STRINGS = 250_000
#: A row of a block lists at most so many strings or words.
LISTED = 1 << 17
_LOWER = text.lowered()


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the bytes before it; and each text's first.

    Before a text's first byte stand zeros.
    """
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    firsts = offsets + np.arange(count + 1)
    room = np.zeros(len(data) + count * (DEPTH + 1), np.uint8)
    shift = np.repeat(np.arange(count) * (DEPTH + 1) + DEPTH, sizes)
    room[np.arange(len(data)) + shift] = _LOWER[data]
    ends = offsets[1:] + np.arange(count) * (DEPTH + 1) + DEPTH
    room[ends] = END
    packed = np.zeros(len(room), np.int64)
    for back in range(DEPTH + 1):
        packed[back:] |= room[: len(room) - back].astype(np.int64) << 8 * back
    real = np.ones(len(room), bool)
    for pad in range(DEPTH):
        real[offsets[:-1] + np.arange(count) * (DEPTH + 1) + pad] = False
    return packed[real], firsts


def _tally(marked: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal numbers."""
    values = np.concatenate(marked)
    order = np.argsort(values, kind="stable")
    values, held = values[order], np.concatenate(counts)[order]
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[new], np.add.reduceat(held, new) if len(new) else held


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[new], np.diff(np.append(new, len(values)))


class Counter:
    """Counts how often training texts hold each number; those of other texts alone count as zero."""

    def __init__(self) -> None:
        self.values, self.counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.room = MERGED_NUMBERS

    def add(self, values: np.ndarray, learnt: np.ndarray) -> None:
        found, counts = _distinct(values << 1 | learnt)
        self.values.append(found >> 1)
        self.counts.append(np.where(found & 1, counts, 0))
        self.room -= len(found)
        if self.room < 0:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = _tally(self.values, self.counts)
        self.values, self.counts, self.room = [values], [counts], MERGED_NUMBERS
        return values, counts


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of 62 bits for each word and each text's end, and each text's first."""
    words, firsts = text.word_hashes(data, offsets)
    ends = firsts[1:]
    return np.insert((words >> np.uint64(2)).view(np.int64), ends, 1), firsts + np.arange(len(firsts))


def _count(part: pa.RecordBatch, counters: dict[Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], Counter]) -> None:
    """Add the strings or words of some texts to the counter of each way to number them."""
    learnt = part.column("learnt").to_numpy(zero_copy_only=False).astype(np.int64)
    for row, data, offsets in text.text_runs(part.column("text"), RUN_BYTES):
        for numbered, counter in counters.items():
            values, firsts = numbered(data, offsets)
            counter.add(values, np.repeat(learnt[row : row + len(offsets) - 1], np.diff(firsts)))


class _Block:
    """Texts, packed as they come, and the counts of what they hold."""

    def __init__(self, schema: pa.Schema) -> None:
        self.sink, self.size = pa.BufferOutputStream(), 0
        # Each thread would keep buffers of its own.
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9), use_threads=False)
        self.out = pa.ipc.new_stream(self.sink, schema, options=options)
        self.counters = {byte_strings: Counter(), _words: Counter()}

    def add(self, part: pa.RecordBatch) -> None:
        self.out.write_batch(part)
        self.size += part.column("text").nbytes
        _count(part, self.counters)

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """The texts in one row, then the strings and the words with their counts, in rows of bounded size."""
        self.out.close()
        yield _block_row(number, texts=pa.array([self.sink.getvalue().to_pybytes()], pa.binary()))
        for numbered, name in ((byte_strings, "string"), (_words, "word")):
            values, counts = self.counters.pop(numbered).total()
            for first in range(0, len(values), LISTED):
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (values[first : first + LISTED], counts[first : first + LISTED])]
                yield _block_row(number, **{f"{name}s": lists[0], f"{name}_counts": lists[1]})


def _block_row(number: int, **given: pa.Array) -> pa.RecordBatch:
    kinds = {"texts": pa.binary()} | dict.fromkeys(("strings", "string_counts", "words", "word_counts"), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(given.get(x, pa.nulls(1, kind)) for x, kind in kinds.items())], ["block", *kinds])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts, and count what each pack holds."""
    block, number = None, TaskContext.get().partitionId() << 32
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            block = block or _Block(part.schema)
            block.add(part)
            if block.size >= BLOCK_BYTES:
                yield from block.rows(number)
                block, number = None, number + 1
    if block:
        yield from block.rows(number)


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """By Stirling's series at ``z + 8``."""
    far = z + 8
    series = (far - 0.5) * np.log(far) - far + 0.9189385332046727 + 1 / (12 * far) - 1 / (360 * far**3)
    product = z.copy()
    for i in range(1, 8):
        product *= z + i
    return series - np.log(product)


def _estimated(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's estimate, its weight against longer contexts, and the log of the mixed probability of its data."""
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - 1.1447298858494002
    estimate = (ones + 0.5) / (zeros + ones + 1)
    if longer is None:
        return estimate, np.ones(len(own)), own
    return estimate, 1 / (1 + np.exp(np.minimum(longer - own, 700.0))), np.logaddexp(longer, own) - np.log(2.0)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def deep_chances(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Mix the contexts of two bytes and more.

    The strings hold all those that share their last two context bytes. Returns,
    for each string and each of the eight decisions on its last byte, the chance
    of a one; and the nodes of one context byte: which, zeros, ones, and the log
    probability that longer contexts give to their data.
    """
    back = np.zeros(len(strings), np.int64)
    for place in range(1, DEPTH + 1):
        back = back << 8 | (strings >> 8 * place & 0xFF)
    byte, chances, tops = strings & 0xFF, np.empty((len(strings), 8)), []
    for place in range(8):
        # In this order the nodes of every depth are runs, and each holds those of the next depth.
        keys = (1 << place | byte >> 8 - place) << 8 * DEPTH | back
        order = np.argsort(keys)
        keys, one = keys[order], (byte[order] >> 7 - place & 1).astype(bool)
        starts = _firsts(keys)
        held = np.diff(np.append(starts, len(keys)))
        keys = keys[starts]
        zeros, ones = (np.add.reduceat(np.where(x, counts[order], 0), starts).astype(np.float64) for x in (~one, one))
        chance, _, mixed = _estimated(zeros, ones, None)
        leaf = np.arange(len(keys))
        for depth in reversed(range(1, DEPTH)):
            keys = keys >> 8
            starts = _firsts(keys)
            parent = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
            keys, leaf = keys[starts], parent[leaf]
            zeros, ones, longer = (np.add.reduceat(x, starts) for x in (zeros, ones, mixed))
            if depth > 1:
                estimate, weight, mixed = _estimated(zeros, ones, longer)
                chance = (weight * estimate)[leaf] + (1 - weight)[leaf] * chance
        chances[order, place] = np.repeat(chance, held)
        tops.append((keys, zeros, ones, longer))
    return chances, [np.concatenate(x) for x in zip(*tops, strict=True)]


def _deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``deep_chances`` to strings that come ordered by ``near``, their last two context bytes."""

    def mixed(strings: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        chances, (node, zeros, ones, longer) = deep_chances(strings, counts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(strings) + 1) * 8, pa.int32()), pa.array(chances.ravel()))
        own, tops = [pa.array(strings), lists], [pa.array(node), pa.array(zeros), pa.array(ones), pa.array(longer)]
        names = ["string", "chances", "node", "zeros", "ones", "longer"]
        for first in range(0, len(strings), 50_000):
            part = [x.slice(first, 50_000) for x in own]
            yield pa.RecordBatch.from_arrays(part + [pa.nulls(len(part[0]), x.type) for x in tops], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(node), x.type) for x in own] + tops, names)

    held, size = [], 0
    for batch in batches:
        held.append([batch.column(x).to_numpy() for x in ("near", "string", "n")])
        size += len(batch)
        if size >= CHUNK_STRINGS:
            near, strings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            # The last pair of bytes may go on in the next batch.
            whole = int(np.searchsorted(near, near[-1]))
            if whole:
                yield from mixed(strings[:whole], counts[:whole])
            held, size = [[near[whole:], strings[whole:], counts[whole:]]], len(near) - whole
    if size:
        _, strings, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        yield from mixed(strings, counts)


def _shallow(top: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each node of one context byte, the chance that short contexts give to a one, and the weight of longer ones."""
    node, zeros, ones, longer = (top.column(x).to_numpy() for x in ("node", "zeros", "ones", "longer"))
    estimate, weight, mixed = _estimated(zeros, ones, longer)
    place = node >> 8
    root = [np.bincount(place, x, 256) for x in (zeros, ones, mixed)]
    first, sure, _ = _estimated(*root)
    known, rest = np.zeros(1 << 16), np.zeros(1 << 16)
    known[node] = (sure * first)[place] + (1 - sure)[place] * weight * estimate
    rest[node] = (1 - sure)[place] * (1 - weight)
    return known, rest


def string_probabilities(counts: DataFrame) -> DataFrame:
    """For each ``string``, the log10 probability of its last byte after the others.

    ``counts``: ``string`` and ``n``, how often training texts hold it, maybe never.
    Strings are dealt out once, by their last two context bytes: all longer
    contexts are then in one place. The nodes of one context byte are at most
    65,280, whatever the corpus, and go to every task.
    """
    near = F.expr("cast(shiftright(string, 8) & 65535 as int)").alias("near")
    dealt = counts.select(near, "string", "n").repartition("near").sortWithinPartitions("near")
    deep = stored(dealt.mapInArrow(_deep, "string long, chances array<double>, node long, zeros double, ones double, longer double"), "contexts")
    top = deep.where("node is not null").groupBy("node").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "longer")))
    known, rest = _shallow(top.toArrow())

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column("string").to_numpy()
            chances = batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            value = np.zeros(len(strings))
            for place in range(8):
                node = (1 << place | (strings & 0xFF) >> 8 - place) << 8 | (strings >> 8 & 0xFF)
                one = known[node] + rest[node] * chances[:, place]
                value += np.log10(np.where(strings >> 7 - place & 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([batch.column("string"), pa.array(value)], ["string", "value"])

    return deep.where("string is not null").select("string", "chances").mapInArrow(valued, "string long, value double")


class Lookup:
    """Finds numbers in a sorted array through a table of their hashes."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.bits = max(12, int(len(keys)).bit_length() + 2)
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, values: np.ndarray) -> np.ndarray:
        index = self.table[self._slot(values)]
        other = np.flatnonzero(self.keys[index] != values)
        index[other] = np.searchsorted(self.keys, values[other])
        return index


def _scored(packs: pa.Table, answers: pa.Table) -> pa.Table:
    """Score the texts of a block. Words without an answer are in this block alone."""
    is_word = answers.column("word").to_numpy()
    keys, values = answers.column("key").to_numpy(), answers.column("value").to_numpy()
    first = answers.column("first").to_numpy()
    order = np.argsort(keys[~is_word])
    strings, chances = Lookup(keys[~is_word][order]), values[~is_word][order]
    texts = packs.column("texts")[0].as_buffer()
    # Counting a block's words again takes less than moving the counts with the texts.
    counter = Counter()
    for part in pa.ipc.open_stream(texts):
        _count(part, {_words: counter})
    own, counts = counter.total()
    counts = counts.astype(np.float64)
    at = np.searchsorted(own, keys[is_word])
    new = counts > 0
    counts[at], new[at] = values[is_word], first[is_word] & (values[is_word] > 0)
    words, parts = Lookup(own), []
    for part in pa.ipc.open_stream(texts):
        for row, data, offsets in text.text_runs(part.column("text"), RUN_BYTES):
            found, firsts = byte_strings(data, offsets)
            score = np.add.reduceat(chances[strings.find(found)], firsts[:-1])
            found, ends = _words(data, offsets)
            held = counts[words.find(found)]
            ids = part.column("doc_id").slice(row, len(offsets) - 1)
            columns = [np.diff(ends), np.add.reduceat((held > 0).astype(np.int64), ends[:-1]), np.add.reduceat(np.log10(held + 1), ends[:-1]), score, np.diff(offsets) + 1]
            held_out = ~part.column("learnt").slice(row, len(ids)).to_numpy(zero_copy_only=False)
            parts.append(pa.table([ids, pa.array(held_out), *map(pa.array, columns)], ["doc_id", "held_out", "n_tokens", "n_known", "word_score", "score", "n_bytes"]))
    done = pa.concat_tables(parts)
    # The block's share of the distinct training words stands in its first row.
    return done.append_column("new_words", pa.array(np.concatenate([[new.sum()], np.zeros(len(done) - 1, np.int64)])))


def score_texts(docs: DataFrame, learnt: Column) -> DataFrame:
    """Score every text by a context tree and, for comparison, by word frequencies.

    ``docs``: ``doc_id`` and ``text``; others are ignored. ``learnt`` says which rows the
    model learns from; null means no. A-Z count as lower case; a null text counts as empty. Returns for
    each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    that training texts hold), ``train_tokens``, ``base_score`` (the log10
    probability under word frequencies, each count raised by one), ``score`` (that under
    the tree, the text's end included) and ``bits_per_byte``.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    blocks = stored(rows.mapInArrow(_blocks, "block long, texts binary, strings array<long>, string_counts array<long>, words array<long>, word_counts array<long>"), "blocks")

    def held(keys: str, counts: str) -> DataFrame:
        return blocks.select("block", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(counts).alias("n"))).alias("x")).select("block", "x.key", "x.n")

    # A string or word has one row for each block that holds it, and blocks are large.
    totals = stored(held("strings", "string_counts").groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "strings")
    chances = string_probabilities(totals.select(F.col("key").alias("string"), "n")).withColumnRenamed("string", "key")
    of_strings = totals.select("key", "blocks").join(chances, "key").select(F.explode("blocks").alias("block"), "key", "value", F.lit(False).alias("word"), F.lit(False).alias("first"))
    total = held("words", "word_counts").groupBy("key").agg(F.sum("n").cast("double").alias("value"), F.collect_list("block").alias("blocks")).where("size(blocks) > 1")
    of_words = total.select("key", "value", F.array_min("blocks").alias("least"), F.explode("blocks").alias("block"))
    of_words = of_words.select("block", "key", "value", F.lit(True).alias("word"), (F.col("least") == F.col("block")).alias("first"))
    packs = blocks.where("texts is not null").select(F.col("block").alias("pack"), "texts")
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, word_score double, score double, n_bytes long, new_words long"
    done = stored(packs.groupBy("pack").cogroup(of_strings.union(of_words).groupBy("block")).applyInArrow(_scored, schema), "scores")
    size = done.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))).alias("tokens"), F.sum("new_words").alias("words")).first()
    tokens, distinct = size["tokens"] or 0, size["words"] or 0
    return done.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
