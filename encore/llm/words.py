"""Texts as bytes and words, for operators that read whole texts in Arrow batches.

Two notions of a word are used.  A *token* is a run of anything but ASCII white
space.  A *term* is a run of ASCII letters, digits and non-ASCII characters,
with ``A-Z`` lower-cased, so punctuation and case do not matter.  Both are
defined on UTF-8 bytes, where neither can cut a character in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that one step of an operator holds at a time; a longer text is a step of its own.
STEP_BYTES = 4 << 20

_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def tokens(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split()


def terms(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_TERMS).split()


def steps(batch: pa.RecordBatch, column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` text bytes and at least one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, a null being empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes (none if there are fewer)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    # Horner's rule over doubling widths: a window of 2k words is two windows of k words.
    base = 0x9E3779B97F4A7C15
    power, size, block = base, 1, words
    result, done = None, 0
    while True:
        if width & size:
            result = block[:count] if result is None else result * np.uint64(power) + block[done:done + count]
            done += size
        if size * 2 > width:
            return mixed(result)
        block = block[:len(block) - size] * np.uint64(power) + block[size:]
        power, size = power * power % 2**64, size * 2


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``width`` words that begins at one of the distinct ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:size]) > 0
