"""Encode texts as subword pieces with seeded merge-dropout, and decode them.

Pieces and their merge order come from a trained SentencePiece BPE model.  A
text is cut where no merge can cross, and each part is merged best pair first
from an agenda, a segment tree; see ``encore.llm.merging``.  With dropout, a
keyed hash decides for each candidate merge whether it is skipped, so a word is
cut in various ways in different places, which makes a model trained on the
pieces more robust.  The same text, seed and model always give the same pieces,
and any segmentation decodes to the text.

The distinct parts of a few megabytes of text are merged together without skips.
Only places where the hash skips a candidate are then merged again, each by itself.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.llm.merging import Pairs, merge_word, merge_words, spread
from encore.llm.words import mixed, steps

_SPACE = "▁"  # stands for a space inside pieces
#: A part with its leading spaces; pieces hold spaces only in front, and no line feed.
_PARTS = re.compile(r" *[^ \n]+| +|\n")
_NEVER = 1 << 40


@dataclass
class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback.

    While a part is merged, a character that is no piece goes by its code point plus the number of pieces.
    """

    pairs: Pairs
    symbols: np.ndarray
    bytes: np.ndarray
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(n) for n in range(size)]
        plain = [n for n in range(size) if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
        if any(_SPACE in names[n].lstrip(_SPACE) or "\n" in names[n] for n in plain):
            raise ValueError(f"{path}: pieces must hold spaces only in front, and no line feed")
        by_name = {name: n for n, name in enumerate(names)}
        fallback = [by_name[f"<0x{byte:02X}>"] for byte in range(256)]
        texts = [b""] * size
        for byte, n in enumerate(fallback):
            texts[n] = bytes([byte])
        symbols = np.arange(0x110000, dtype=np.int32) + size
        for n in plain:
            texts[n] = names[n].replace(_SPACE, " ").encode()
            if len(names[n]) == 1:
                symbols[ord(names[n].replace(_SPACE, " "))] = n
        ids = {names[n]: n for n in plain}
        symbol = lambda name: int(symbols[ord(name.replace(_SPACE, " "))]) if len(name) == 1 else ids.get(name)
        best_first = sorted(plain, key=model.get_score, reverse=True)
        merges = [(symbol(names[n][:at]), symbol(names[n][at:]), rank, n)
                  for rank, n in enumerate(best_first) for at in range(1, len(names[n]))]
        return cls(Pairs(*np.array([merge for merge in merges if None not in merge]).T), symbols, np.array(fallback, np.int32), texts)

    def symbols_of(self, text: str) -> np.ndarray:
        return self.symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def spelled(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of merged parts, where characters that are no piece become bytes, and the parts' new sizes."""
        rare = np.flatnonzero(symbols >= len(self.texts))
        letters = [chr(n).encode() for n in (symbols[rare] - len(self.texts)).tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[rare] = [*map(len, letters)]
        ends = np.append(0, np.cumsum(widths))
        found = np.repeat(symbols, widths)
        found[np.repeat(np.isin(np.arange(len(symbols)), rare), widths)] = self.bytes[np.frombuffer(b"".join(letters), np.uint8)]
        edges = ends[np.append(0, np.cumsum(sizes))]
        return found, np.diff(edges)

    def cut(self, part: str, skips: Iterator[int]) -> list[int]:
        """Piece ids of one part, merging adjacent symbols best first but for the candidates that ``skips`` names."""
        merged = np.array(merge_word(self.symbols_of(part).tolist(), self.pairs, skips), np.int32)
        merged = merged[merged >= 0]
        return self.spelled(merged, np.array([len(merged)]))[0].tolist()


def _gaps(keys: np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates pass before one is skipped, drawn for each key."""
    chance = ((mixed(keys) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
    rate = math.log1p(-dropout) if dropout < 1 else -math.inf
    return np.minimum(np.log(chance) / rate, _NEVER).astype(np.int64)


def skips(key: int, dropout: float) -> Iterator[int]:
    """Numbers of the candidate merges to skip, counted in the order in which they come up."""
    at = -1
    for block in itertools.count(0, 16):
        for gap in _gaps(np.arange(block, block + 16, dtype=np.uint64) + np.uint64(key), dropout).tolist():
            at += gap + 1
            yield at


class _Skips:
    """The same for many parts at once, which all come to their next candidate together."""

    def __init__(self, keys: np.ndarray, first: np.ndarray, dropout: float):
        self.keys, self.next, self.dropout = keys.copy(), first.copy(), dropout

    def __call__(self, parts: np.ndarray, candidate: int) -> np.ndarray:
        skipped = self.next[parts] == candidate
        drawing = parts[skipped]
        self.keys[drawing] += np.uint64(1)
        self.next[drawing] += 1 + _gaps(self.keys[drawing], self.dropout)
        return skipped


class Encoder:
    """Encodes texts; each place of a text draws the merges to skip by a keyed hash of its own."""

    def __init__(self, model: PieceModel, dropout: float = 0.0, seed: int = 0):
        self.model, self.dropout, self.seed = model, dropout, seed

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and where those of each text begin and the last ones end.

        A text that is not empty begins with a space of its own.
        """
        parts: list[str] = []
        ends = [0]
        for text in texts:
            parts += _PARTS.findall(" " + text) if text else []
            ends.append(len(parts))
        places = dict(zip(dict.fromkeys(parts), itertools.count()))
        which = np.fromiter(map(places.__getitem__, parts), np.int64, len(parts))
        sizes = np.fromiter(map(len, places), np.int64, len(places))
        symbols = self.model.symbols_of("".join(places))
        merged, left = merge_words(symbols, sizes, self.model.pairs)
        if self.dropout:
            again, other, other_left = self._merge_skipping(texts, np.diff(ends), which, symbols, sizes, sizes - left)
            which[again] = len(left) + np.arange(len(again))
            merged, left = np.concatenate((merged, other)), np.concatenate((left, other_left))
        ids, begins = spread(*self.model.spelled(merged, left), which)
        return ids, begins[ends]

    def _merge_skipping(self, texts: list[str], counts: np.ndarray, which: np.ndarray, symbols: np.ndarray, sizes: np.ndarray,
                        merges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places where a candidate is skipped, and the symbols left of each and their number."""
        starts = np.array([xxhash.xxh3_64_intdigest(text.encode(), self.seed) for text in texts], np.uint64)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = mixed(np.repeat(starts, counts) + inside.astype(np.uint64))
        first = _gaps(keys, self.dropout)
        # Without skips, a part has as many candidates as it has merges.
        again = np.flatnonzero(first < merges[which])
        keys, parts = keys[again], which[again]
        merged, left = merge_words(spread(symbols, sizes, parts)[0], sizes[parts], self.model.pairs,
                                   _Skips(keys, first[again], self.dropout), lambda part: skips(keys[part], self.dropout))
        return again, merged, left


def encode(spark: SparkSession, text: Column | str, model_file: str, dropout: float = 0.0, seed: int = 0) -> Column:
    """Column of piece ids.  Without dropout they are SentencePiece's own, except that U+2581 in a text stays itself.

    A null or empty text has no pieces.  ``dropout`` is the share of candidate merges to skip, from 0 to 1.
    """
    shared = spark.sparkContext.broadcast(PieceModel.load(model_file))

    def work(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, dropout, seed)
        for batch in texts:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for step in steps(pa.record_batch({"text": batch})):
                ids, begins = encoder.encode([one or "" for one in step.column("text").to_pylist()])
                parts.append(pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(work, "array<int>")(text)


def decode(spark: SparkSession, pieces: Column | str, model_file: str) -> Column:
    """Column of the texts that piece ids stand for; null or no pieces give an empty text.

    Bytes that make no UTF-8 text, as where a list of pieces was cut, become replacement characters.
    """
    shared = spark.sparkContext.broadcast(PieceModel.load(model_file).texts)

    def work(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = np.array(shared.value, object)
        for batch in lists:
            yield pa.array([b"".join(texts[one.values.to_numpy()])[1:].decode(errors="replace") if one.is_valid else ""
                            for one in batch], pa.string())

    return F.arrow_udf(work, "string")(pieces)
