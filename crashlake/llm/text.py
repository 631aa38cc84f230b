"""Vectorised reading of Arrow text columns: words, word hashes and shingles.

Texts are read as UTF-8 bytes in runs of a few megabytes, so memory doesn't
depend on the size of a batch. Hashes are 64 bits wide and the same on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeds(count: int, start: int = 1) -> np.ndarray:
    """``count`` odd 64-bit numbers that look random."""
    return mix(np.arange(start, start + count, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


def lowered() -> np.ndarray:
    """For each byte, the byte with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """For each byte, whether it lies outside all the (first, last) spans."""
    table = np.ones(256, bool)
    for first, last in spans:
        table[first : last + 1] = False
    return table


#: Words are runs of anything but a space, a tab and the line breaks.
SPACED_WORDS = byte_class((0x20, 0x20), (0x09, 0x0D))
_LETTERS = seeds(256, 1000)[lowered()]


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Give (first row, bytes, offsets) for runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of rolling hashes, and of its inverse."""

    def of(base: int) -> np.ndarray:
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a run, with A-Z in lower case, and each text's first word.

    ``inside`` says which bytes belong to words. The second result has one
    entry more than there are texts, like ``offsets``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    within = inside[data]
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1]
    last[:-1] &= ~within[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = within[edges]
    last[edges - 1] = within[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of each text, and each text's first shingle.

    A text with fewer words, but not none, has its whole sequence as its only
    shingle.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(made)])
    starts = np.arange(firsts[-1]) + np.repeat(offsets[:-1] - firsts[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    places = seeds(size, 2000)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    short = bool(len(length)) and int(length.min()) < size
    for place in range(size):
        part = padded[starts + place] * places[place]
        total += np.where(length > place, part, np.uint64(0)) if short else part
    return mix(total + length.astype(np.uint64)), firsts


def minima(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The least value of each group that isn't empty; ``firsts`` as from ``shingle_hashes``."""
    return np.minimum.reduceat(values, firsts[:-1][np.diff(firsts) > 0])
