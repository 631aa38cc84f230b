"""Score text quality with naive Bayes features and a linear support vector machine.

Each n-gram that a text holds counts with the log ratio of its frequencies in
good and bad texts. A linear model on these is fitted by dual coordinate
descent and its margins become probabilities. N-grams are of characters
(three bytes) and of word repetition (whether a word equals the one before it).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm import text

BITS = 18
#: Patterns of equal neighbours in five words take the places above the hashed n-grams.
REPEATS = 16
FEATURES = (1 << BITS) + REPEATS
BIAS = 0.1
#: Texts are read in runs of about so many bytes. Its features take some fifty times that for a moment.
RUN_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """Weights for each feature, the features' own scale, and the margin's slope and shift."""

    weights: np.ndarray
    scale: np.ndarray
    bias: float
    slope: float
    shift: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text of a run, and where each text's begin."""
    count = len(offsets) - 1
    width = np.uint64(BITS + 1)
    owner = np.repeat(np.arange(count, dtype=np.uint64), np.diff(offsets))
    grams = np.zeros(0, np.uint64)
    if len(data) > 2:
        packed = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
        hashed = (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        grams = (owner[:-2] << width | hashed)[owner[:-2] == owner[2:]]
    words, firsts = text.word_hashes(data, offsets)
    runs = np.zeros(0, np.uint64)
    if len(words) > 4:
        same = (words[1:] == words[:-1]).astype(np.uint64)
        shape = same[:-3] | same[1:-2] << np.uint64(1) | same[2:-1] << np.uint64(2) | same[3:] << np.uint64(3)
        of = np.repeat(np.arange(count, dtype=np.uint64), np.diff(firsts))
        runs = (of[:-4] << width | (shape + np.uint64(1 << BITS)))[of[:-4] == of[4:]]
    found = np.concatenate([grams, runs])
    found.sort()
    found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
    starts = np.searchsorted(found, np.arange(count + 1, dtype=np.uint64) << width)
    return (found & np.uint64((1 << BITS + 1) - 1)).astype(np.int64), starts


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text.text_runs(batch.column("text"), RUN_BYTES):
            found, starts = features(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("good").slice(row, len(lists)), lists], ["good", "features"])


def descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Fit a linear model to the hinge loss by dual coordinate descent.

    Each row's features are scaled by ``ratio`` and brought to length one.
    """
    values = [ratio[x] / max(np.sqrt(np.square(ratio[x]).sum()), 1e-9) for x in rows]
    weights, bias, duals = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            x, v, sign = rows[i], values[i], signs[i]
            slack = sign * (weights[x] @ v + bias * BIAS) - 1
            new = min(max(duals[i] - slack / (1 + BIAS * BIAS), 0.0), cost)
            if new != duals[i]:
                move = (new - duals[i]) * sign
                weights[x] += move * v
                bias += move * BIAS
                duals[i] = new
    return weights, bias * BIAS


def calibrate(margins: np.ndarray, good: np.ndarray, share: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins; ``share`` weighs the rows."""
    aim = np.where(good, 1 - 1e-3, 1e-3)
    inputs, best = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(best @ inputs, -30, 30)))
        curve = (inputs * (share * p * (1 - p))) @ inputs.T + 1e-4 * np.eye(2)
        best = best - np.clip(np.linalg.solve(curve, inputs @ (share * (p - aim)) + 1e-4 * best), -2, 2)
    return float(max(best[0], 1e-3)), float(best[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit the model on at most ``per_class`` labelled texts of either class.

    ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad); where an id has both, it
    counts as bad. The sample is that of the least hashes of ``doc_id``, so it
    is the same on every run, and its bound lets it be sent to all executors.
    Without labels of both classes, every text scores 0.5.
    """
    clear = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    totals = {x["good"]: x["n"] for x in clear.groupBy("good").agg(F.count("*").alias("n")).collect()}
    picked = [clear.where(F.col("good") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for x in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("good").cast("int").alias("good"), "text")
    # A repeated id may bring more rows than labels; the bound holds for rows too.
    table = rows.mapInArrow(_feature_rows, "good int, features array<int>").limit(2 * per_class).toArrow()
    good = table.column("good").to_numpy() == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, 1.0, 0.0)
    lists = table.column("features").combine_chunks()
    bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    held = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    counts = [1 + np.bincount(np.concatenate([x for x, y in zip(held, good, strict=True) if y == side]), minlength=FEATURES) for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    # Every fifth row is kept for the calibration.
    tried = np.arange(len(held)) % 5 == 0
    learnt = np.flatnonzero(~tried)
    weights, bias = descend([held[i] for i in learnt], np.where(good[learnt], 1.0, -1.0), ratio, cost, epochs)
    lengths = [max(np.sqrt(np.square(ratio[x]).sum()), 1e-9) for x in held]
    margins = np.array([(weights[x] @ ratio[x]) / n + bias for x, n in zip(held, lengths, strict=True)])
    share = np.where(good, totals.get(1, 1) / good.sum(), totals.get(0, 1) / (~good).sum()) / max(sum(totals.values()), 1) * len(good)
    slope, shift = calibrate(margins[tried], good[tried], share[tried])
    return QualityModel((weights * ratio).astype(np.float32), np.square(ratio).astype(np.float32), bias, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, between 0 and 1, to each row.

    Whole texts are scored. A null or empty text has no features and gets the
    score of the model's bias. A column already named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for _, data, offsets in text.text_runs(batch.column("text"), RUN_BYTES):
                found, starts = features(data, offsets)
                sums = [np.concatenate([[0], np.cumsum(x[found], dtype=np.float64)]) for x in (model.weights, model.scale)]
                total, square = (x[starts[1:]] - x[starts[:-1]] for x in sums)
                margin = total / np.sqrt(np.maximum(square, 1e-18)) + model.bias
                parts.append(1 / (1 + np.exp(-(model.slope * margin + model.shift))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts))], [*batch.schema.names, "quality_score"])

    fields = ", ".join(f"`{x.name.replace('`', '``')}` {x.dataType.simpleString()}" for x in docs.schema)
    return docs.mapInArrow(scored, f"{fields}, quality_score double")
