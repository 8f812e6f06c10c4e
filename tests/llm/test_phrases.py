"""Phrases against a direct count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from encore.llm.phrases import WordIndex, collocations, piece_words


def pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def slow_collocations(rows, most_words, least, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        for words in pieces(text):
            totals[lang or "und"] += len(words)
            for size in range(1, most_words + 1):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[at:at + size])] += 1
    found = []
    for lang, of in counts.items():
        frequent = {phrase: n for phrase, n in of.items() if n >= least and len(phrase) > 1}
        scored = []
        for phrase, a in frequent.items():
            score, cut = min((1_000_000 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = lambda other: any(other[k:k + len(phrase)] == phrase for k in range(len(other) - len(phrase) + 1))
            if not any(len(other) > len(phrase) and 100 * n >= 50 * a and inside(other) for other, n in frequent.items()):
                scored.append((-score, -a, " ".join(phrase).encode(), of[phrase[:cut]], of[phrase[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def test_pieces_and_words_are_those_of_the_definition():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(" \t\n\x0b\x0c\r.,;:!?aBé\x1c\x85 ") for _ in range(rng.randrange(40)))
        want = [word for piece in pieces(text) for word in [*piece, "."]][:-1]
        assert [word.decode() for word in piece_words(text.encode())] == want, repr(text)


def test_intervals_hold_every_phrase_in_both_directions():
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 300):
        ids = np.append(0, rng.integers(0, 5, size)).astype(np.int32)
        for depth, found in enumerate(WordIndex(ids, 5).phrases(5), 1):
            want = Counter(run for run in zip(*(ids.tolist()[at:] for at in range(depth))) if 0 not in run)
            assert {tuple(words): n for words, n in zip(found.words.tolist(), found.size.tolist())} == want
            for starts, text in ((found.start, ids), (found.reversed_start, ids[::-1])):
                suffixes = sorted([*text[at:at + 5].tolist(), *[0] * 5][:5] for at in range(len(text)))
                for words, start, n in zip(found.words.tolist(), starts.tolist(), found.size.tolist()):
                    words = words if text is ids else words[::-1]
                    assert all(one[:depth] == words for one in suffixes[start:start + n])


def test_collocations_match_a_direct_count(spark):
    rng = random.Random(3)
    words = "new York the of City é bank 1st a-b".split()
    text = lambda: "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), text()) for _ in range(250)]
    rows += [("en", "New York City " * 300), ("en", None), ("fr", ""), ("xx", " . "), *[("copies", "exactly the same text")] * 40]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(6)
    for most_words, least, best, chars in ((3, 10, 2000, 500), (2, 3, 5, 10**7), (4, 6, 40, 2000)):
        found = collocations(docs, most_words=most_words, least=least, best=best, group_chars=chars)
        assert sorted(tuple(row) for row in found.collect()) == slow_collocations(rows, most_words, least, best)
    assert collocations(docs.where("false")).collect() == []
