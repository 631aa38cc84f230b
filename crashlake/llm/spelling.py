"""Group the spelling variants of words: find words one letter apart and the form that each stands for.

Words are compared by how often they hold each letter. Among words of equal length or lengths one
apart, one product of two blocks of letter counts gives all squared distances, and only
pairs at distance one or two can differ by a single edit. A word is compared with the words of its own
cell and the neighbouring ones; a cell holds the words of one length with equal numbers of letters from each of a
few groups of the alphabet, and a single edit changes these numbers by one letter at most.

Stored words are small files but many rows, and each is sent to several cells. Spark judges by the files and would
broadcast such tables through the driver, so joins of words ask for a merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.storage import stored

#: The letters of words: a-z after lower-casing A-Z, and the range from À to ÿ as it stands.
LETTERS = "A-Za-zÀ-ÿ"
_FIRST_ACCENT, _PLAIN = 0xC0, 26
_ALPHABET = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(_FIRST_ACCENT, 0x100))))
#: Letters fall into so many groups by their code.
GROUPS = 5
#: At most about so many words on either side of a product.
BLOCK = 2000
_TASK_PRODUCTS = 200
#: Letter counts of longer words are squared in double precision.
_LONG = 1000
_SAME_CELL, _SAME_LENGTH, _SHORTER, _RESIDENT = range(4)


def _steps() -> list[tuple[int, list[int]]]:
    """How a cell differs from those its words are sent to, so that every pair of cells meets once."""
    one = np.eye(GROUPS, dtype=int)
    moved = [(_SAME_LENGTH, list(map(int, one[j] - one[i]))) for i in range(GROUPS) for j in range(i + 1, GROUPS)]
    return [(_SAME_CELL, [0] * GROUPS), *moved, *((_SHORTER, list(map(int, row))) for row in one)]


def _codes(words: pa.ChunkedArray) -> np.ndarray:
    """The code points of words of one length, a row each."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    places = np.where(codes < _FIRST_ACCENT, codes - ord("a"), codes - _FIRST_ACCENT + _PLAIN).astype(np.int64)
    places += np.arange(len(codes))[:, None] * len(_ALPHABET)
    counts = np.bincount(places.ravel(), minlength=len(codes) * len(_ALPHABET)).reshape(len(codes), -1)
    return counts.astype(np.float32 if codes.shape[1] <= _LONG else np.float64)


def one_edit_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word of ``some`` becomes the one beside it by one replaced or one inserted letter."""
    length = some.shape[1]
    if length == others.shape[1]:
        return (some != others).sum(axis=1) == 1
    before = np.logical_and.accumulate(some == others[:, :length], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((some == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= length


def _near_words(table: pa.Table) -> pa.Table:
    """Compare the words sent to a cell with those that live there."""
    kinds = table.column("kind").to_numpy()
    home = table.take(np.flatnonzero(kinds == _RESIDENT))
    found = []
    if len(home):
        codes = _codes(home.column("word"))
        counts = _letter_counts(codes)
        squares = (counts * counts).sum(axis=1)
        for kind in (_SAME_CELL, _SAME_LENGTH, _SHORTER):
            sent = table.take(np.flatnonzero(kinds == kind))
            if not len(sent):
                continue
            visiting = _codes(sent.column("word"))
            letters = _letter_counts(visiting)
            distances = squares - 2 * (letters @ counts.T) + (letters * letters).sum(axis=1)[:, None]
            one, two = np.divmod(np.flatnonzero(distances == (1 if kind == _SHORTER else 2)), len(home))
            near = one_edit_apart(visiting[one], codes[two])
            some, others = sent.take(one[near]), home.take(two[near])
            if kind == _SAME_CELL:  # both words of a pair live here and are sent here
                found.append((some, others))
            else:
                found += [(some, others), (others, some)]
    parts = [pa.table({"word": a.column("word"), "near": b.column("word"), "near_n": b.column("n")}) for a, b in found]
    return pa.concat_tables(parts) if parts else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, both ways round: ``word``, ``near`` and ``near_n``.

    ``words``: distinct ``word`` of ``LETTERS`` without A-Z, and its number ``n``.
    """
    groups = ["".join(x for x in _ALPHABET if ord(x) % GROUPS != group) for group in range(GROUPS)]
    housed = words.select("word", "n", F.array(*(F.length(F.translate("word", others, "")) for others in groups)).alias("cell"))
    cells = housed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    steps = F.array(*(F.struct(F.lit(kind).alias("kind"), F.array(*map(F.lit, step)).alias("step")) for kind, step in _steps()))
    sent = housed.withColumn("to", F.explode(steps)).select("word", "n", F.zip_with("cell", "to.step", lambda a, b: a + b).alias("cell"), "to.kind")
    sent = sent.where(F.array_min("cell") >= 0)
    halls = sent.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).join(cells.hint("merge"), "cell")

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Each block of residents meets each part of those sent to the cell."""
        placed = rows.join(halls.hint("merge"), "cell").withColumn(own, F.pmod(F.xxhash64("word"), own_count).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1))).select("cell", "block", "part", "kind", "word", "n")

    residents = dealt(housed.withColumn("kind", F.lit(_RESIDENT)), "block", "blocks", "part", "parts")
    visitors = dealt(sent, "part", "parts", "block", "blocks")
    products = halls.agg(F.sum(F.col("blocks") * F.col("parts"))).first()[0] or 0
    # Products take long for their few bytes, by which Spark would put them all into one task.
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), products // _TASK_PRODUCTS)
    group = ["cell", "block", "part"]
    return residents.union(visitors).repartition(tasks, *group).groupBy(*group).applyInArrow(_near_words, "word string, near string, near_n long")


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """How often each word of ``text`` occurs in all documents: ``word`` and ``n``. Only A-Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), 0)).alias("run"))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(lowered.alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word to its end. A form is more frequent than its word, so there are no circles."""
    while True:
        forms = stored(forms, "forms")
        ends = forms.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        if forms.join(ends, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(ends, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all documents, each with the more frequent word that it is a variant of.

    ``docs``: ``text``; other columns are ignored, and a null text has no words. Words are whole runs of ``LETTERS``, A-Z in lower case, of at
    least ``least_length`` letters that occur at least ``least_count`` times. Two words are near if one inserted, deleted or replaced letter
    makes one of the other. Returns ``word``, ``n`` (its occurrences), ``n_near`` (how many words are near), ``form``
    (the near word that occurs most, of equals the first in code-point order, if it occurs at least ``ratio`` times as often; else null),
    ``form_n`` (its occurrences) and ``root`` (where following the forms ends; the word itself if it has none).
    """
    words = stored(word_counts(docs, least_length, least_count), "words")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n") >= ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    known = stored(known, "variants")
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
