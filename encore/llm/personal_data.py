"""Find personal data in texts, written plainly or in disguise.

Plain identifiers (email and IP addresses, payment cards, phone numbers) are
found in the text as it stands.  Then a transducer rewrites what hides them:
look-alike characters become ASCII, spelled digits become digits, and ``(at)``
or ``dot`` become the sign they stand for.  The same detectors run on the
rewritten text, and what they find is mapped back to the characters of the
original, so that a disguised identifier can be removed where it stands.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.llm.words import terms

#: Kinds of identifiers, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<kind:string,start:bigint,stop:bigint,disguised:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                             ("disguised", pa.bool_())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_REST = re.compile(r"\.(?<=[0-9]\.)[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones; NFKC covers full-width and styled forms.
_LOOKALIKES = dict(zip("аеорсхуіѕјԁһкмтвнАВЕКМНОРСТХІЅЈ" "οανιρτκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcxyisjdhkmtbhABEKMHOPCTXISJ" "oaviptkABEZHIKMNOPTYX", strict=True))
# Soft hyphen, zero-width characters and joiners; then dashes, full stops, a middle dot and fixed spaces.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SIGNS = {"\u2010": "-", "\u2011": "-", "\u2012": "-", "\u2013": "-", "\u3002": ".", "\u2024": ".", "\u00b7": ".", "\u00a0": " ", "\u202f": " "}

_DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_DIGIT = rf"(?:{'|'.join(sorted(_DIGITS, key=len, reverse=True))}|[0-9])"
# White space before a sign counts from the first character of its run, so that a long run is read once and not from each of its characters.
_OPEN = r"(?:(?<!\s)\s++)?[\[({<]"
_DOT = rf"(?:{_OPEN}\s*(?:dot|point|punkt|punto)\s*[\])}}>]\s*|(?<=\w)\s+dot\s+(?=\w))"
_AT = rf"{_OPEN}\s*(?:at|arobase|arroba|ät)\s*[\])}}>]\s*"
# A bare "at" counts only where a host with a disguised dot follows, or an address-like name stands before it.
_BARE_AT = rf"(?<=\w)\s+at\s+(?=[a-z0-9-]+{_DOT}[a-z])|(?<=[._%+0-9-][a-z0-9])\s+at\s+(?=[a-z0-9-]+\.[a-z])"
# Two words with a sign between them; the underscore is part of a word.
_NAME = r"(?:\w++[.%+-]\w++|\w[^\W_]*+_\w++)"
_NAME_AT = rf"(?<![\w.%+-])(?={_NAME}\s++at\s++[a-z0-9-]++\.[a-z])[\w.%+-]++(?P<name_at>\s++at\s++)"
_SPELLED = rf"\b{_DIGIT}(?:(?:[ -]+|{_DOT}){_DIGIT})+\b"
_WORDS = re.compile(rf"(?P<digits>(?:\bplus\s+|\+\s*)?{_SPELLED})|{_NAME_AT}|(?P<at>{_AT}|{_BARE_AT})|(?P<dot>{_DOT})", re.I)
_IN_DIGITS = re.compile(rf"(?P<plus>plus\s+|\+\s*)|(?P<digit>{_DIGIT})|(?P<dot>{_DOT})|(?P<gap>[ -]+)", re.I)
# Signs of a disguise in words; most texts have none and skip the slower pattern.
_MARKED = re.compile(r"[\[({<]\s*(?:at|arobase|arroba|ät|dot|point|punkt|punto)\s*[\])}>]|\sat\s+[a-z0-9-]+\.[a-z]", re.I)
# A spelled digit next to another digit, spelled or not.
_SPELLED_WORD = _DIGIT.replace("|[0-9]", "")
_SPELLED_PAIR = re.compile(rf"\b{_SPELLED_WORD}(?:[ -]+|{_DOT}){_DIGIT}|[0-9](?:[ -]+|{_DOT}){_SPELLED_WORD}\b", re.I)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    done, rest = 0, _IP_REST.search(text)
    while rest:
        start, after = rest.start(), rest.start() + 1
        while start > done and "0" <= text[start - 1] <= "9":
            start -= 1
        if start < rest.start():
            done = after = rest.end()
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text[start:done].split(".")):
                yield start, done
        rest = _IP_REST.search(text, after)


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, stop) of every plain identifier, sorted; spans of one kind never overlap."""
    found = [(start, 0, stop) for start, stop in _emails(text)]
    found += [(start, 1, stop) for start, stop in _addresses(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


class _Letters(dict):
    """ASCII stand-in of a non-ASCII character, worked out once: itself if it has none."""

    def __missing__(self, letter: str) -> str:
        plain = "" if letter in _INVISIBLE else _SIGNS.get(letter) or _LOOKALIKES.get(letter) or letter
        if plain == letter:
            digit, compatible = unicodedata.digit(letter, None), unicodedata.normalize("NFKC", letter)
            plain = str(digit) if digit is not None else compatible if len(compatible) == 1 and compatible.isascii() else letter
        self[letter] = plain
        return plain


_PLAIN = _Letters()


class Rewriting:
    """A text with some pieces replaced, that can tell where each of its characters came from."""

    def __init__(self, text: str, pieces: list[tuple[int, int, str]]):
        """``pieces``: (start, stop, replacement), sorted and disjoint."""
        parts, self._at, self._from, at, done = [], [], [], 0, 0
        for start, stop, new in [*pieces, (len(text), len(text), "")]:
            for kept, first, last, whole in ((text[done:start], done, start, False), (new, start, stop, True)):
                if kept:
                    self._at.append(at)
                    self._from.append((first, last, whole))
                    parts.append(kept)
                    at += len(kept)
            done = stop
        self.text = "".join(parts)

    def source(self, start: int, stop: int) -> tuple[int, int]:
        """The original characters behind ``text[start:stop]``; a replaced piece counts whole."""
        i, j = bisect_right(self._at, start) - 1, bisect_right(self._at, stop - 1) - 1
        (first, _, whole), (last, end, ending) = self._from[i], self._from[j]
        return first if whole else first + start - self._at[i], end if ending else last + stop - self._at[j]


def _letter_pieces(text: str) -> list[tuple[int, int, str]]:
    strange = {c for c in set(text) if c > "\x7f" and _PLAIN[c] != c}
    if not strange:
        return []
    return [(m.start(), m.end(), _PLAIN[m[0]]) for m in re.finditer(f"[{re.escape(''.join(sorted(strange)))}]", text)]


def _word_pieces(text: str) -> list[tuple[int, int, str]]:
    words = terms(text.encode())
    if b"dot" not in words and not _MARKED.search(text) and not _SPELLED_PAIR.search(text):
        return []
    pieces = []
    for match in _WORDS.finditer(text):
        if match["name_at"]:
            pieces.append((*match.span("name_at"), "@"))
        elif not match["digits"]:
            pieces.append((match.start(), match.end(), "@" if match["at"] else "."))
        elif not match[0].replace(" ", "").replace("-", "").replace("+", "").isdigit():
            for part in _IN_DIGITS.finditer(text, match.start(), match.end()):
                new = "+" if part["plus"] else "." if part["dot"] else "" if part["gap"] else _DIGITS.get(part[0].lower(), part[0])
                pieces.append((part.start(), part.end(), new))
    return pieces


def personal_spans(text: str) -> list[dict]:
    """All identifiers of a text, with their places in code points, sorted by start and then kind."""
    plain = identifiers(text)
    spans = {(start, kind, stop): False for start, kind, stop in plain}
    letters = [] if text.isascii() else _letter_pieces(text)
    first = Rewriting(text, letters) if letters else None
    words = _word_pieces(first.text if first else text)
    if letters or words:
        second = Rewriting(first.text if first else text, words)
        for start, kind, stop in identifiers(second.text):
            start, stop = second.source(start, stop)
            if first:
                start, stop = first.source(start, stop)
            if not any(k == kind and a <= start and stop <= b for a, k, b in plain):
                spans[start, kind, stop] = True
    return [{"kind": KINDS[kind], "start": start, "stop": stop, "disguised": disguised}
            for (start, kind, stop), disguised in sorted(spans.items())]


def _search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([personal_spans(text) if text else [] for text in batch.to_pylist()], _ARROW)


def personal_data(text: Column | str) -> Column:
    """Column of the identifiers in a text column.

    Each has ``kind``, ``start`` and ``stop`` (code points, end exclusive) and ``disguised``, which is false for
    those found in the text as it stands.  A null or empty text has none; equal texts get equal results.
    """
    return F.arrow_udf(_search, SPANS)(text)
