"""Encode texts as byte-level BPE tokens, and decode them.

Vocabulary, merges and the rule for cutting texts into words come from a
tokenizer file in the JSON format of the ``tokenizers`` library, and the ids are
that library's own.  The distinct words of a few megabytes of text are merged
together, each by a segment tree over the ranks of its adjacent pairs; see
``encore.llm.merging``.
"""

from __future__ import annotations

import itertools
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from encore.llm.merging import Pairs, merge_words, spread
from encore.llm.words import steps

#: How byte-level tokenizers cut a text: English endings, letters, digits and other signs with a space before, white space.
_WORDS = r"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{digits}+| ?[^\s{letters}{digits}]+|\s+(?!\S)|\s+"


def _letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in the file: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {**{chr(byte): byte for byte in visible}, **{chr(0x100 + n): byte for n, byte in enumerate(hidden)}}


def _unknown_letters() -> frozenset[str]:
    """Letters and digits of a later Unicode version than the tokenizer library's, to which they are other signs.

    Those that may be newer than its tables are put to it.
    """
    doubtful = regex.findall(r"[\p{L}\p{N}]", "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn"))
    cut = {span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"!{c}\n" for c in doubtful))}
    return frozenset(c for n, c in enumerate(doubtful) if (3 * n, 3 * n + 2) in cut)


def _word_pattern(unknown: frozenset[str]) -> regex.Pattern:
    known = lambda kind: rf"[\p{{{kind}}}--[{''.join(sorted(unknown))}]]" if unknown else rf"\p{{{kind}}}"
    return regex.compile(_WORDS.format(letters=known("L"), digits=known("N")))


@dataclass
class BytePairs:
    """A byte-level BPE tokenizer."""

    plain: regex.Pattern
    pattern: regex.Pattern  # much slower, and needed only for texts with ``unknown`` letters
    unknown: frozenset[str]
    pairs: Pairs
    bytes: np.ndarray
    texts: list[bytes]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, cutter, added = found["model"], found["pre_tokenizer"] or {}, found["added_tokens"]
        plain = (model["type"] == "BPE" and cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"]
                 and not found["normalizer"] and not any(model.get(name) for name in (
                     "dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
                 and not any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added))
        if not plain:
            raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
        ids, byte_of = model["vocab"], _letters_of_bytes()
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        left, right, merged = (np.array(column) for column in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges)))
        texts = [b""] * (1 + max([*ids.values(), *(token["id"] for token in added)]))
        for name, number in ids.items():
            texts[number] = bytes(map(byte_of.get, name)) if all(c in byte_of for c in name) else name.encode()
        for token in added:
            texts[token["id"]] = token["content"].encode()
        of_byte = {byte: ids[letter] for letter, byte in byte_of.items()}
        unknown = _unknown_letters()
        return cls(_word_pattern(frozenset()), _word_pattern(unknown), unknown, Pairs(left, right, np.arange(len(merges)), merged),
                   np.array([of_byte[n] for n in range(256)], np.int32), texts, {token["content"]: token["id"] for token in added})

    def words(self, text: str) -> list[str]:
        """A text's words; the string of an added token is one by itself."""
        pattern = self.plain if text.isascii() or self.unknown.isdisjoint(text) else self.pattern
        if not any(token in text for token in self.added):
            return pattern.findall(text)
        longest_first = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        return [word for part in regex.split(f"({longest_first})", text)
                for word in ([part] if part in self.added else pattern.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where those of each text begin and the last ones end."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += self.words(text)
            ends.append(len(words))
        places = dict(zip(dict.fromkeys(words), itertools.count()))
        which = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        coded = [b"+" if word in self.added else word.encode() for word in places]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ids, sizes = merge_words(self.bytes[np.frombuffer(b"".join(coded), np.uint8)], sizes, self.pairs)
        starts = np.cumsum(sizes) - sizes
        for token, number in self.added.items():
            if token in places:
                ids[starts[places[token]]] = number
        ids, begins = spread(ids, sizes, which)
        return ids, begins[ends]


def encode(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Column of token ids, as the library gives them without tokens of its own at either end.

    A null or empty text has no tokens.  The string of an added token such as ``<|endoftext|>`` becomes that token.
    """
    shared = spark.sparkContext.broadcast(BytePairs.load(tokenizer_file))

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for step in steps(pa.record_batch({"text": batch})):
                ids, begins = shared.value.encode([text or "" for text in step.column("text").to_pylist()])
                parts.append(pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(work, "array<int>")(text)


def decode(spark: SparkSession, ids: Column | str, tokenizer_file: str) -> Column:
    """Column of the texts that token ids stand for; null or no ids give an empty text.

    Ids that no token has are passed over.  Bytes that make no UTF-8 text become replacement characters.
    """
    shared = spark.sparkContext.broadcast(BytePairs.load(tokenizer_file).texts)

    def work(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = np.array([*shared.value, b""], object)
        for batch in lists:
            numbers = batch.flatten().fill_null(-1).to_numpy()
            known = texts[np.where((numbers >= 0) & (numbers < len(texts)), numbers, -1)].tolist()
            ends = np.append(0, np.cumsum(batch.value_lengths().fill_null(0))).tolist()
            yield pa.array([b"".join(known[a:b]).decode(errors="replace") for a, b in zip(ends, ends[1:])], pa.string())

    return F.arrow_udf(work, "string")(ids)
