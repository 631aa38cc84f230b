"""Encode texts with a SentencePiece BPE vocabulary, and decode them.

For each prefix of a text, one piece alone can be the last of its encoding. The
table of these is filled from left to right: an automaton names the pieces that
end at a place, and the one that can follow the last piece before it is the
entry. The ids are then read off backwards. This takes time in proportion to the
text, whatever its merges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Units of up to so many characters whose ids a worker remembers, in each of two generations.
MOST_KEPT, LONGEST_KEPT = 250_000, 40
MOST_PAIRS = 1_000_000
NEVER = float("-inf")


class PieceEncoder:
    """The vocabulary of a model file: pieces, scores and byte pieces."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        self.end = model.eos_id()
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        special = {i for i in range(len(model)) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.special = special
        self.scores = {p: model.get_score(i) for i, p in enumerate(self.pieces) if i not in special}
        self.matches = ahocorasick.Automaton()
        self.edges: dict[int, tuple[list, list]] = {}
        for i, piece in enumerate(self.pieces):
            if i not in special and (edges := self.merged(piece)):
                self.edges[i] = edges
                self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.texts = pa.array([b"" if i in special else p.encode() for i, p in enumerate(self.pieces)], pa.binary())
        self.texts = pc.if_else(pa.array([i in self.byte_of for i in range(len(model))]), pa.array([bytes([self.byte_of.get(i, 0)]) for i in range(len(model))]), self.texts)
        self.units = self.unit_pattern()
        self.follows: dict[int, bool] = {}
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def unit_pattern(self) -> re.Pattern:
        """Finds the parts of a text that are encoded on their own.

        A part ends where no piece can cross: before spaces, as long as pieces
        only have them at their start, and between a letter and such punctuation
        or white space as follows no letter in any piece.
        """
        pieces = [p for i, p in enumerate(self.pieces) if i not in self.special]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            return re.compile("(?s).+")
        after = {b for p in pieces for a, b in zip(p, p[1:]) if a.isalpha()}
        ends = re.escape("".join(c for c in "\n\t.,;:!?)\"" if c not in after)) or SPACE
        return re.compile(f"(?s)(?:{SPACE}+|.)[^{SPACE}{ends}]*(?:(?<![^\\W\\d_])[{ends}][^{SPACE}{ends}]*)*")

    def merged(self, text: str) -> tuple[list, list] | None:
        """Merge a short text by the best score first, from the left among equals.

        Returns, if one piece results, what stood at the text's right and left
        edge in turn, each with the score of the merge that took it in.
        """
        parts, right, left = list(text), [], []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return None
            at = scores.index(best)
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            if at == 0:
                left.append((parts[0], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*right, (text, NEVER)], [*left, (text, NEVER)]

    def can_follow(self, one: int, two: int) -> bool:
        """Whether the two pieces stay as they are when their joint text is merged.

        They don't if what stands on either side of their border at some time
        merges sooner than both are taken in by their own pieces.
        """
        ends, starts = self.edges[one][0], self.edges[two][1]
        i = j = 0
        while True:
            (a, inward), (b, onward) = ends[i], starts[j]
            across = self.scores.get(a + b, NEVER)
            if across > inward and across >= onward and across != NEVER:
                return False
            if inward == onward == NEVER:
                return True
            if inward >= onward:
                i += 1
            else:
                j += 1

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text in which spaces are already marked."""
        size = len(unit)
        sizes, last, follows = [1] * (size + 1), [-1] * (size + 1), self.follows
        filled = 0
        for end, (length, piece) in self.matches.iter(unit):
            # An entry that stays at -1 is of a character that no piece holds.
            if end >= filled:
                before = last[end + 1 - length]
                if before >= 0:
                    key = before << 32 | piece
                    fits = follows.get(key)
                    if fits is None:
                        fits = follows[key] = self.can_follow(before, piece)
                    if not fits:
                        continue
                filled = end + 1
                sizes[filled], last[filled] = length, piece
        if len(follows) > MOST_PAIRS:
            follows.clear()
        ids, at = [], size
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend([self.bytes[b] for b in reversed(unit[at - 1].encode())])
            at -= sizes[at]
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[bytes]:
        """The ids of each unit of a text, as 32-bit numbers. Those of short units are remembered."""
        found = []
        for unit in self.units.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = self.kept.get(unit)
            if ids is None:
                ids = self.older.get(unit) or array("i", self.encode_unit(unit)).tobytes()
                if len(unit) <= LONGEST_KEPT:
                    if len(self.kept) >= MOST_KEPT:
                        self.older, self.kept = self.kept, {}
                    self.kept[unit] = ids
            found.append(ids)
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts first."""
        flat = pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values))
        joined = pc.binary_join(flat, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([x.as_py().decode("utf-8", "replace") for x in joined], pa.string())
        spaced = pc.replace_substring(texts, SPACE, " ")
        return pc.if_else(pc.starts_with(spaced, " "), pc.utf8_slice_codeunits(spaced, 1), spaced)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to each row.

    ``token_ids`` are those of the whole text with an end id after them, as the
    sentencepiece library gives them for a BPE model that keeps all white space.
    ``decoded`` is the text that the ids stand for. A null text counts as empty:
    its only id is the end. ``model_file`` is read on Spark's driver and sent to
    the executors. Columns that already have these names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        end = array("i", [encoder.end]).tobytes()
        for batch in batches:
            column = batch.column("text")
            for first in range(0, len(column), 500):
                part, ids, counts = batch.slice(first, 500), [], [0]
                for value in part.column("text"):
                    ids.append(b"".join(encoder.encode(value.as_py() or "")) + end)
                    counts.append(counts[-1] + len(ids[-1]) // 4)
                lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, encoder.decode(lists)], [*part.schema.names, "token_ids", "decoded"])

    fields = ", ".join(f"`{x.name.replace('`', '``')}` {x.dataType.simpleString()}" for x in docs.schema)
    return docs.mapInArrow(encoded, f"{fields}, token_ids array<int>, decoded string")
