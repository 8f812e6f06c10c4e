"""Quality rules for documents: simple counts, and n-gram perplexity by language.

Each language has a modified Kneser-Ney model of its own over characters.  A
text must not vouch for itself, so texts are dealt into two halves by their
hash, copies together, and each half is measured by the model of the other.

The n-grams of a corpus grow with it and with its languages, so they stay in a
Spark table.  Those that make up at least a fixed share of all n-grams are few,
and are shared with every task; what a text holds of the others is joined with
the table, where none is frequent enough to make one task large.

A document is rejected where its perplexity leaves its language's band on
either side: far above it, text is noise or another language, and far below it,
it repeats itself.  What counts is the median over a few equal parts of the text,
so that one odd line, as with a password or an address, does not decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import as_bytes, covered, hashes, steps, tokens, window_hashes
from encore.session import scratch_table

#: Characters in an n-gram, as UTF-16 units, so that its code fills 64 bits exactly.
ORDER = 4
UNITS = 1 << 16
#: An n-gram is shared with every task if it makes up at least one in so many.
FREQUENT_ONE_IN = 4_000_000
#: Equal parts of a text of which the typical one is judged.
PARTS = 5
#: Size up to which values are numbered through a table and not by sorting.
_TABLE = 1 << 23


def _folded(unit: int) -> int:
    """Lower case for letters, one sign for all white space and one for all digits."""
    letter = chr(unit)
    lower = letter.lower()
    return ord(" ") if letter.isspace() else ord("0") if letter.isdecimal() else ord(lower) if len(lower) == 1 else unit


FOLDED = np.array([_folded(unit) for unit in range(UNITS)], np.int64)


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of values below ``size``, sorted, and the place of each value among them."""
    if size > _TABLE:
        return np.unique(values, return_inverse=True)
    place = np.zeros(size, np.int64)
    place[values] = 1
    seen = np.flatnonzero(place)
    place[seen] = np.arange(len(seen))
    return seen, place[values]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the distinct n-grams, which of them ends at each unit of the texts, and the texts' sizes.

    A text begins after white space.
    """
    pad = (" " * (ORDER - 1)).encode("utf-16-le")
    coded = [text.encode("utf-16-le") for text in texts]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 2
    letters, at = _numbered(FOLDED[np.frombuffer(pad + pad.join(coded), np.uint16)], UNITS)
    pairs, at = _numbered(at[:-1] * len(letters) + at[1:], len(letters)**2)
    inside = np.ones(len(at) - 2, bool)
    ends = np.cumsum(sizes + ORDER - 1)[:-1]  # where the padding after a text ends, counted from the first text
    for k in range(ORDER - 1):
        inside[ends - (ORDER - 1) + k] = False
    grams, at = _numbered((at[:-2] * len(pairs) + at[2:])[inside], len(pairs)**2)
    of_pair = letters[pairs // len(letters)] * UNITS + letters[pairs % len(letters)]
    first, last = (of_pair[half].astype(np.uint64) for half in np.divmod(grams, len(pairs)))
    return (first << np.uint64(32) | last).view(np.int64), at, sizes


def _by_model(batch: pa.RecordBatch) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, half, rows, and their ``_grams``) for each language and half in a batch."""
    language = batch.column("language").dictionary_encode()
    group = language.indices.to_numpy().astype(np.int64) * 2 + batch.column("half").to_numpy()
    for number in np.unique(group).tolist():
        rows = np.flatnonzero(group == number)
        yield language.dictionary[number // 2].as_py(), number % 2, rows, *_grams(batch.column("text").take(pa.array(rows)).to_pylist())


def _keyed(docs: DataFrame, text: str, language: Column | str) -> DataFrame:
    """``text`` and ``language`` without nulls, ``half``, and two hashes that together tell texts of a language apart."""
    language = F.col(language) if isinstance(language, str) else language
    named = docs.select(F.coalesce(text, F.lit("")).alias("text"), _name(language).alias("language"))
    key, other = _keys(F.col("text"), F.col("language"))
    return named.select("text", "language", key.alias("key"), other.alias("other"), F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))


def _name(language: Column) -> Column:
    """A null language is one of its own, and no other has its name."""
    return F.coalesce(F.concat(F.lit("="), language), F.lit(""))


def _keys(text: Column, name: Column) -> tuple[Column, Column]:
    return F.xxhash64(text, name), F.xxhash64(F.lit(1), text, name)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for step in steps(batch):
            for language, half, _, codes, at, _ in _by_model(step):
                times = np.bincount(at, minlength=len(codes))
                none = np.zeros(len(codes), np.int64)
                yield pa.record_batch({"language": pa.array([language] * len(codes), pa.string()), "gram": pa.array(codes),
                                       "n0": pa.array(none if half else times), "n1": pa.array(times if half else none)})


def _discounts(grams: DataFrame, order: int) -> DataFrame:
    """One row for each language: what to take, in each half, from n-grams seen once, twice and more often."""
    found = grams.groupBy("language").agg(*(F.greatest(F.count_if(F.col(f"n{half}") == n), F.lit(1)).alias(f"seen{half}{n}")
                                            for half in (0, 1) for n in (1, 2, 3, 4)))

    def taken(half: int, n: int) -> Column:
        seen = lambda n: F.col(f"seen{half}{n}")
        share = seen(1) / (seen(1) + 2 * seen(2))
        return F.greatest(F.lit(0.05), F.least(F.lit(n - 0.05), n - (n + 1) * share * seen(n + 1) / seen(n)))

    return found.select("language", F.lit(order).alias("order"), *(taken(half, n).alias(f"d{half}{n}") for half in (0, 1) for n in (1, 2, 3)))


def fit_language_models(docs: DataFrame, text: str = "text", language: Column | str = "lang") -> DataFrame:
    """One row for each language and n-gram that the documents hold.

    ``n0`` and ``n1`` are its counts in either half; ``chance0`` and ``chance1`` are the probabilities of its last
    character after the others, as estimated from that half.
    """
    return _estimated(scratch_table(_keyed(docs, text, language).select("text", "language", "half")
                                    .mapInArrow(_count, "language string, gram bigint, n0 bigint, n1 bigint")
                                    .groupBy("language", "gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))))


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit(UNITS**(order - 1) - 1))


def _estimated(counts: DataFrame) -> DataFrame:
    grams = {ORDER: counts}
    for order in range(ORDER, 1, -1):
        # A shorter n-gram counts once for each different character before it.
        grams[order - 1] = scratch_table(grams[order].groupBy("language", _suffix(order).alias("gram"))
                                         .agg(*(F.count_if(F.col(n) > 0).alias(n) for n in ("n0", "n1"))))
    discounts = scratch_table(reduce(DataFrame.unionAll, [_discounts(table, order) for order, table in grams.items()]).coalesce(1))
    after = Window.partitionBy("language", F.shiftrightunsigned("gram", 16))
    chances = None
    for order in range(1, ORDER + 1):
        table = grams[order].join(discounts.where(F.col("order") == order).drop("order"), "language")
        if chances is None:
            table = table.withColumns({"below0": F.lit(1 / UNITS), "below1": F.lit(1 / UNITS)})
        else:
            below = chances.select("language", F.col("gram").alias("suffix"), F.col("chance0").alias("below0"), F.col("chance1").alias("below1"))
            table = table.withColumn("suffix", _suffix(order)).join(below, ["language", "suffix"])
        for half in (0, 1):
            n, below = F.col(f"n{half}"), F.col(f"below{half}")
            taken = F.when(n == 0, 0.0).when(n == 1, F.col(f"d{half}1")).when(n == 2, F.col(f"d{half}2")).otherwise(F.col(f"d{half}3"))
            total = F.sum(n).over(after)
            table = table.withColumn(f"chance{half}", F.when(total > 0, (n - taken + F.sum(taken).over(after) * below) / total).otherwise(below))
        chances = table.select("language", "gram", "n0", "n1", "chance0", "chance1")
    return scratch_table(chances)


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, special signs, repeated lines, and words in three-word runs that occur again."""
    words = tokens(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = window_hashes(hashes(words), 3)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = covered(len(words), np.flatnonzero(times[which] > 1), 3) if len(times) < len(runs) else np.zeros(1)
    signs = sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")))
    return len(words), len(b"".join(words).decode()), signs, len(lines) - len(set(lines)), int(repeated.sum())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = ("key bigint, other bigint, language string, half bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)
             + ", surprises array<double>, surprise_squares double, n_grams bigint, rare array<struct<part:bigint,gram:bigint,times:bigint>>")


def _typical(sums: list[Column]) -> Column:
    """Median over the parts of a text of their mean surprise, given each part's sum; 0 for an empty text."""
    edge = lambda part: F.ceil(F.col("n_grams") * part / PARTS)
    means = [F.when(edge(part + 1) > edge(part), total / (edge(part + 1) - edge(part))) for part, total in enumerate(sums)]
    ordered = F.array_sort(F.array_compact(F.array(*means)))
    return F.when(F.col("n_grams") > 0, F.get(ordered, F.floor((F.size(ordered) - 1) / 2))).otherwise(0.0)


def _measured(docs: DataFrame, models: DataFrame, frequent_one_in: int) -> DataFrame:
    """One row for each document: its keys, counts, number of n-grams, and typical negative log probability of a character."""
    every = models.agg(F.sum(F.col("n0") + F.col("n1"))).first()[0] or 0
    is_frequent = (F.col("n0") + F.col("n1")) * frequent_one_in >= every
    surprises = models.select("language", "gram", (-F.log("chance1")).alias("s0"), (-F.log("chance0")).alias("s1"), is_frequent.alias("frequent"))
    frequent = surprises.where("frequent").drop("frequent").orderBy("language", "gram").toArrow().combine_chunks()
    names = frequent["language"].to_pandas().to_numpy()
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
    gram, s0, s1 = (frequent[name].to_numpy() for name in ("gram", "s0", "s1"))
    shared = docs.sparkSession.sparkContext.broadcast({
        names[a]: (gram[a:b], (s0[a:b], s1[a:b])) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(names)])})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch):
                counts = np.array([text_counts(one) for one in as_bytes(step.column("text"))], np.int64)
                sums, squares = np.zeros(len(step) * PARTS), np.zeros(len(step) * PARTS)
                n_grams, rare = np.zeros(len(step), np.int64), [np.zeros((3, 0), np.int64)]
                for language, half, rows, codes, at, sizes in _by_model(step):
                    known, surprises = shared.value.get(language, (np.zeros(0, np.int64), (np.zeros(0), np.zeros(0))))
                    place = np.searchsorted(known, codes)
                    found = place < len(known)
                    found[found] = known[place[found]] == codes[found]
                    surprise = np.zeros(len(codes))
                    surprise[found] = surprises[half][place[found]]
                    inside = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    part = np.repeat(rows, sizes) * PARTS + inside * PARTS // np.repeat(sizes, sizes)
                    sums += np.bincount(part, surprise[at], len(sums))
                    squares += np.bincount(part, surprise[at]**2, len(sums))
                    n_grams[rows] = sizes
                    seldom = np.flatnonzero(~found[at])
                    pair, times = np.unique(part[seldom] * len(codes) + at[seldom], return_counts=True)
                    rare.append(np.array([pair // max(1, len(codes)), codes[pair % max(1, len(codes))], times]))
                part, code, times = np.concatenate(rare, axis=1)
                row, part = np.divmod(part, PARTS)
                order = np.argsort(row, kind="stable")
                offsets = np.searchsorted(row[order], np.arange(len(step) + 1)).astype(np.int32)
                seldom = pa.StructArray.from_arrays([pa.array(part[order]), pa.array(code[order]), pa.array(times[order])], ["part", "gram", "times"])
                yield pa.record_batch({**{name: step.column(name) for name in ("key", "other", "language", "half")},
                                       **{name: pa.array(counts[:, n]) for n, name in enumerate(COUNTS)},
                                       "surprises": pa.ListArray.from_arrays(pa.array(np.arange(len(step) + 1, dtype=np.int32) * PARTS), pa.array(sums)),
                                       "surprise_squares": pa.array(squares.reshape(-1, PARTS).sum(axis=1)), "n_grams": pa.array(n_grams),
                                       "rare": pa.ListArray.from_arrays(pa.array(offsets), seldom)})

    found = scratch_table(docs.mapInArrow(measure, _MEASURED).withColumn("row", F.monotonically_increasing_id()))
    surprise = F.when(F.col("half") == 0, F.col("s0")).otherwise(F.col("s1"))
    rest = (found.select("row", "language", "half", F.inline("rare")).join(surprises.where("not frequent"), ["language", "gram"])
            .groupBy("row").agg(*(F.sum(F.when(F.col("part") == part, surprise * F.col("times"))).alias(f"more{part}") for part in range(PARTS)),
                                F.sum(surprise * surprise * F.col("times")).alias("more_squares")))
    or_none = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    return (found.drop("rare", "half").join(rest, "row", "left")
            .withColumns({"surprise": _typical([F.get("surprises", F.lit(part)) + or_none(f"more{part}") for part in range(PARTS)]),
                          "surprise_squares": F.col("surprise_squares") + or_none("more_squares")})
            .drop("row", "surprises", "more_squares", *(f"more{part}" for part in range(PARTS))))


def _fails_counts(least_words: int = 50, repeated_per_cent: int = 50) -> Column:
    return ((F.col("n_words") < least_words)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * repeated_per_cent))


def with_quality(docs: DataFrame, text: str = "text", language: Column | str = "lang", into: str = "quality",
                 spread: float = 1.0, deviations: float = 1.5, frequent_one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Add a column ``into`` with the counts of each text, ``base_failed`` and ``kept``.

    A text fails the counts with fewer than 50 words or with more than half of them in repeated three-word runs.
    Of the others, those are kept whose mean surprise lies in their language's band: the median of all documents that
    pass, give or take ``spread`` times the range between the quartiles plus ``deviations`` standard errors of a mean
    over as many characters.  So short texts, whose perplexity varies by chance, get a wider band.

    A null or empty text fails the counts.  A null language counts as one of its own.  Other columns stay as they are;
    one named ``into`` is replaced.
    """
    keyed = _keyed(docs, text, language)
    measured = scratch_table(_measured(keyed, fit_language_models(docs, text, language), frequent_one_in))
    passed = measured.where(~_fails_counts())
    grams = F.sum("n_grams")
    mean = F.sum(F.col("surprise") * F.col("n_grams")) / grams
    bands = scratch_table(passed.groupBy("language").agg(
        F.percentile_approx("surprise", [0.25, 0.5, 0.75]).alias("q"),
        F.sqrt(F.greatest(F.sum("surprise_squares") / grams - mean * mean, F.lit(0.0))).alias("deviation")).coalesce(1))
    q = F.col("q")
    width = spread * (q[2] - q[0]) + deviations * F.col("deviation") / F.sqrt("n_grams")
    kept = ~_fails_counts() & (F.abs(F.col("surprise") - q[1]) <= width)
    fields = [*COUNTS, "surprise", "surprise_squares", "n_grams"]
    verdicts = scratch_table(measured.join(bands, "language", "left").select(
        F.col("key").alias("__key"), F.col("other").alias("__other"),
        F.struct(*fields, _fails_counts().alias("base_failed"), F.coalesce(kept, F.lit(False)).alias("kept")).alias("__quality"))
        .dropDuplicates(["__key", "__other"]))
    key, other = _keys(F.coalesce(text, F.lit("")), _name(F.col(language) if isinstance(language, str) else language))
    return (docs.withColumns({"__key": key, "__other": other}).join(verdicts, ["__key", "__other"], "left")
            .withColumn(into, F.col("__quality")).drop("__key", "__other", "__quality"))
