"""Byte-pair merging of very many words at once, by segment trees over the ranks of adjacent pairs.

Each word has a tree whose leaves are its adjacent pairs and whose root is the
leftmost pair of lowest rank.  A merge changes three leaves and the nodes above
them, so a word takes as many steps as it has merges, each of logarithmic cost.
The trees of short words of like size are the rows of one matrix, and every step
merges one pair in each row.  Long words are rare and have a tree of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

#: Leaves of the largest tree that shares a matrix with others.
SHORT = 32
#: Stands where a symbol has been merged into the one before it.
_GONE = -1


class Pairs:
    """The pairs of symbols that may merge, with their ranks and what they become; symbols are below 2**31."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        """``rank`` runs from 0; pairs that share a rank become the same symbol."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.never = int(rank.max()) + 1 if len(rank) else 0
        self.ranks = np.append(rank[order], self.never).astype(np.int32)
        self.merged = np.zeros(self.never + 1, np.int32)
        self.merged[rank] = merged
        self.by_key = dict(zip(keys.tolist(), rank.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``never``."""
        keys = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.ranks[place], self.never)


def merge_words(symbols: np.ndarray, sizes: np.ndarray, pairs: Pairs,
                skip: Callable[[np.ndarray, int], np.ndarray] | None = None,
                skips_of: Callable[[int], Iterator[int]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word until no pair is left: always the leftmost of those with the lowest rank.

    ``symbols`` are the words' symbols one after another, ``sizes`` how many each word has; both are returned anew.
    ``skip`` may leave candidates out: of words that have all come to the candidate of some number, counted from 0, it
    tells which leave it out.  ``skips_of`` gives the numbers that it leaves out of one word.
    """
    result = symbols.astype(np.int32)
    starts = np.cumsum(sizes) - sizes
    below, leaves = 1, 1
    while leaves <= SHORT:
        words = np.flatnonzero((sizes > below) & (sizes <= leaves + 1))
        if len(words):
            _merge_rows(result, words, starts, sizes, pairs, leaves, skip)
        below, leaves = leaves + 1, leaves * 2
    for word in np.flatnonzero(sizes > below).tolist():
        here = slice(starts[word], starts[word] + sizes[word])
        result[here] = merge_word(result[here].tolist(), pairs, skips_of(word) if skips_of else iter(()))
    left = result != _GONE
    ends = np.append(0, np.cumsum(left))
    return result[left], ends[starts + sizes] - ends[starts]


def _merge_rows(result: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pairs: Pairs, leaves: int, skip) -> None:
    """Merge words of at most ``leaves`` + 1 symbols in place; each is a row of flat matrices."""
    width = leaves + 2  # one place more than a word can have, for what comes after its end
    inside = np.arange(width) < sizes[words, None]
    places = (starts[words, None] + np.arange(width))[inside]
    text = np.full((len(words), width), _GONE, np.int32)
    text[inside] = result[places]
    tree = np.full((len(words), 2 * leaves), pairs.never * leaves, np.int32)
    tree[:, leaves:] = pairs.rank(text[:, :leaves], text[:, 1:leaves + 1]) * leaves + np.arange(leaves, dtype=np.int32)
    for size in (1 << n for n in reversed(range(leaves.bit_length() - 1))):
        np.minimum(tree[:, 2 * size:4 * size:2], tree[:, 2 * size + 1:4 * size:2], out=tree[:, size:2 * size])
    after = np.tile(np.arange(1, width + 1, dtype=np.int32), len(words))
    before = np.tile(np.arange(-1, width - 1, dtype=np.int32), len(words))
    flat, nodes_of = text.reshape(-1), tree.reshape(-1)
    never = pairs.never * leaves
    rows, candidate = np.arange(len(words)), 0
    while True:
        best = nodes_of[rows * (2 * leaves) + 1]
        open_ = best < never
        rows, best = rows[open_], best[open_]
        if not len(rows):
            break
        at = best & (leaves - 1)
        row, node = rows * width, rows * (2 * leaves)
        if skip is None:
            merging = slice(None)
        else:
            skipped = skip(words[rows], candidate)  # an open row has had a candidate in every step so far
            merging = ~skipped
            _update(nodes_of, node[skipped], at[skipped, None] + leaves, np.int32(never), leaves)
        candidate += 1
        at, best, row, node = at[merging], best[merging], row[merging], node[merging]
        right = after[row + at]
        behind, ahead = after[row + right], before[row + at]
        both = pairs.merged[best // leaves]
        flat[row + at], flat[row + right] = both, _GONE
        after[row + at] = behind
        before[row + behind] = at
        # Node 0 belongs to no tree: it takes the changes of pairs that are not there.
        changed = np.stack((at + leaves, np.where(ahead >= 0, ahead + leaves, 0), np.where(right < leaves, right + leaves, 0)), axis=1)
        values = np.stack((pairs.rank(both, flat[row + behind]) * leaves + at,
                           pairs.rank(flat[row + np.maximum(ahead, 0)], both) * leaves + ahead,
                           np.full(len(at), never)), axis=1)
        _update(nodes_of, node, changed, np.minimum(values, never), leaves)
    result[places] = text[inside]


def _update(tree: np.ndarray, base: np.ndarray, nodes: np.ndarray, values: np.ndarray, leaves: int) -> None:
    """Set leaves of each tree and bring the nodes above them up to date."""
    base = base[:, None]
    tree[base + nodes] = values
    for _ in range(leaves.bit_length() - 1):
        nodes = nodes >> 1
        child = base + 2 * nodes
        tree[base + nodes] = np.minimum(tree[child], tree[child + 1])


def merge_word(symbols: list[int], pairs: Pairs, skips: Iterator[int] = iter(())) -> list[int]:
    """Merge one word of any size; merged symbols leave -1 behind.  ``skips`` are numbers of candidates to leave out."""
    size = len(symbols)
    leaves = 1 << max(0, size - 2).bit_length()
    rank = pairs.by_key.get
    never = pairs.never * leaves
    tree = [never] * (2 * leaves)
    for at in range(size - 1):
        tree[leaves + at] = min(never, rank(symbols[at] << 32 | symbols[at + 1], pairs.never) * leaves + at)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))

    def change(at: int, value: int) -> None:
        node = leaves + at
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    candidate, skipped = 0, next(skips, -1)
    while tree[1] < never:
        best, at = divmod(tree[1], leaves)
        candidate += 1
        if candidate - 1 == skipped:
            skipped = next(skips, -1)
            change(at, never)
            continue
        right = after[at]
        both = symbols[at] = int(pairs.merged[best])
        symbols[right] = _GONE
        behind, ahead = after[right], before[at]
        after[at] = behind
        if right < size - 1:
            change(right, never)
        if behind < size:
            before[behind] = at
            change(at, min(never, rank(both << 32 | symbols[behind], pairs.never) * leaves + at))
        else:
            change(at, never)
        if ahead >= 0:
            change(ahead, min(never, rank(symbols[ahead] << 32 | both, pairs.never) * leaves + ahead))
    return symbols


def spread(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each run in ``which``, one run after another, and where each begins and the last one ends.

    ``sizes`` are the sizes of the runs that ``values`` consist of.
    """
    ends = np.append(0, np.cumsum(sizes[which]))
    shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
    return values[np.repeat(shift, sizes[which]) + np.arange(ends[-1])], ends
