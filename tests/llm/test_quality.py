"""Quality counts against direct ones, and the language models against the definition of a distribution."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from encore.llm.quality import ORDER, UNITS, _grams, fit_language_models, text_counts, with_quality


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:n] for n, line in enumerate(lines)), len(again))


def test_counts_match_direct_ones():
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "é", "b ", " ", "\n", "#", "\x0b", "\x85", " ", "a b c "]) for _ in range(rng.randrange(80)))
             for _ in range(500)]
    for text in ["", "\n\n", "a a a", *texts]:
        assert text_counts(text.encode()) == slow_counts(text), repr(text)


def test_grams_end_at_each_character_of_each_text():
    for texts in (["", "aB", "", "ж"], ["𠮷7"], [""], ["", ""]):
        codes, at, sizes = _grams(texts)
        units = [np.frombuffer(("   " + text.lower().replace("7", "0")).encode("utf-16-le"), np.uint16).tolist() for text in texts]
        want = [sum(unit << 16 * (3 - k) for k, unit in enumerate(one[n:n + ORDER])) for one in units for n in range(len(one) - 3)]
        assert codes.view(np.uint64)[at].tolist() == want and sizes.tolist() == [len(one) - 3 for one in units]
        assert len(set(codes.tolist())) == len(codes) == len(set(at.tolist()))


def chance(counts, gram):
    """The definition, for one half: ``counts[n]`` has the times of the n-grams."""
    if not gram:
        return 1 / UNITS
    level = counts[len(gram)]
    once, twice, thrice, more = (max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4))
    share = once / (once + 2 * twice)
    discount = lambda n: float(np.clip([0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * more / thrice],
                                       [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])[min(n, 3)])
    seen = [n for other, n in level.items() if other[:-1] == gram[:-1]]
    if not seen:
        return chance(counts, gram[1:])
    n = level.get(gram, 0)
    return (n - discount(n) + sum(map(discount, seen)) * chance(counts, gram[1:])) / sum(seen)


def test_chances_match_the_definition_and_sum_to_one(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("аабвв ") for _ in range(60)) for _ in range(8)]
    docs = spark.createDataFrame([(text, lang) for text in texts for lang in ("x", None)], "text string, lang string")
    rows = fit_language_models(docs).collect()
    assert {r.language for r in rows} == {"=x", ""}
    for half in (0, 1):
        as_text = lambda code: (code % 2**64).to_bytes(8, "big").decode("utf-16-be")
        counts = {ORDER: {as_text(r.gram): r[f"n{half}"] for r in rows if r.language and r[f"n{half}"]}}
        for order in range(ORDER, 1, -1):
            counts[order - 1] = Counter(gram[1:] for gram in counts[order])
        for r in rows:
            assert abs(r[f"chance{half}"] - chance(counts, as_text(r.gram))) < 1e-9
        for context in ("   ", "аав", "ббб"):
            seen = sum(chance(counts, context + letter) for letter in "абв ")
            assert abs(seen + (UNITS - 4) * chance(counts, context + "z") - 1) < 1e-9


def made_up_docs(spark):
    """Sentences of two invented languages, with noise and a text that repeats itself."""
    rng = random.Random(3)
    syllables = {"x": "ta re mi no sol ka".split(), "y": "üb och ein gra tz".split()}
    prose = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(n)) + "."
    rows = [(n, prose("xy"[n % 2], 60 + n), "xy"[n % 2], "a") for n in range(120)]
    noise = " ".join("".join(chr(rng.randrange(97, 123)) for _ in range(7)) for _ in range(200))
    rows += [(500, noise, "x", "a"), (501, "ta re mi " * 100, "x", "a"), (502, None, "x", "a"), (503, "", None, "a"), (504, "re ta", "y", "a")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept string")


def test_noise_and_repetition_are_rejected_and_prose_is_kept(spark):
    docs = made_up_docs(spark)
    rows = {r.doc_id: r for r in with_quality(docs.repartition(3)).collect()}
    assert {n for n in range(500, 505) if rows[n].quality.kept} == set()
    assert {n for n in range(500, 505) if rows[n].quality.base_failed} == {501, 502, 503, 504}
    assert sum(rows[n].quality.kept for n in range(120)) >= 115 and rows[0].kept == "a"
    assert with_quality(docs.where("false")).collect() == []


def test_noise_in_other_scripts_is_rejected(spark):
    """The texts are made up: words of a few syllables, and random letters in words of the same lengths."""
    rng = random.Random(5)
    rows = []
    for lang, syllables in (("ru", "та ре ми но со ль ка"), ("el", "τα ρε μι νο σο λκ"), ("zh", "今天 天气 很好 我们 出去 学习")):
        parts = syllables.split()
        letters = [chr(ord(parts[0][0]) // 32 * 32 + n) for n in range(24)]
        words = lambda: ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(120)]
        rows += [(lang, n, " ".join(words())) for n in range(60)]
        rows += [(lang, 100 + n, " ".join("".join(rng.choice(letters) for _ in word) for word in words())) for n in range(3)]
    found = with_quality(spark.createDataFrame(rows, "lang string, n int, text string")).collect()
    for lang in ("ru", "el", "zh"):
        assert not [r.n for r in found if r.lang == lang and r.n >= 100 and r.quality.kept]
        assert sum(r.quality.kept for r in found if r.lang == lang) >= 54


def test_each_language_has_a_band_of_its_own(spark):
    """Verdicts stay the same when another language joins, however many there are, and with few shared n-grams."""
    rng = random.Random(6)
    prose = lambda parts, n: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(n))
    thai = [("th", n, prose("กา มี ไป ดู นา".split(), 70 + n)) for n in range(40)]
    others = [(f"l{k}" if k else "es", n, prose("ta re mi no sol ka pe lu".split()[:2 + k % 6], 80)) for k in range(70) for n in range(60 if k == 0 else 2)]
    verdicts = lambda rows, **more: {r.n: r.quality for r in with_quality(spark.createDataFrame(rows, "lang string, n int, text string"), **more)
                                     .where("lang = 'th'").collect()}
    alone = verdicts(thai)
    assert sum(found.kept for found in alone.values()) >= 36
    for found in (verdicts(thai + others), verdicts(thai + others, frequent_one_in=500)):
        assert all(found[n].kept == one.kept and abs(found[n].surprise - one.surprise) < 1e-9 for n, one in alone.items())
