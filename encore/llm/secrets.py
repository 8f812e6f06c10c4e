"""Find credentials in texts, and confirm encoded ones by their structure.

Assignments, access key ids and long hexadecimal strings are found by their
form.  Encoded keys and signed tokens look like any other base64 or hex, so
candidates are decoded first and reported only if they parse: nested lengths
that fill the whole of a private key's encoding, or a token header that names
its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A JSON object in base64 starts with these letters.
_TOKEN = re.compile(r"e[wy](?<![A-Za-z0-9_-]..)[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Hexadecimal digits in either case that may be a key's encoding.
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{14,}")
# One line of base64, perhaps followed by the further lines of an armoured block, which may all be indented or follow
# line feeds written as escapes; the letter of an escape before the first line is none of its own.
_BASE64 = re.compile(r"(?:(?<=\\)[nr])?([A-Za-z0-9+/_-]{40,}={0,2})(?:(?:\r?\n[A-Za-z0-9+/]+)+={0,2}"
                     r"|(\r?\n[ \t]+|(?:\\+r)?\\+n)[A-Za-z0-9+/]+(?:\2[A-Za-z0-9+/]+)*={0,2})?")
_ESCAPES = re.compile(r"\\+[nr]")

_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def _decoded(text: str) -> bytes:
    """The bytes of a base64 text in either alphabet, or none if it is no base64."""
    text = "".join(_ESCAPES.sub("", text).split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]]:
    """(tag, content) of each element if their lengths fill the data exactly, else an empty list."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return []
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return []
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return []
        found.append((tag, data[at:at + size]))
        at += size
    return found


def _fields(data: bytes) -> list[bytes]:
    """Byte strings that each follow their own four-byte length, as long as they fit."""
    found, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            break
        found.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a whole private key: a version, then key numbers or a wrapped key, or an SSH key file."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        return len(_fields(data[len(magic):])) >= 3
    outer = _elements(data)
    if len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    tags = [tag for tag, _ in inner]
    if len(inner) < 2 or tags[0] != _INTEGER or len(inner[0][1]) != 1:
        return False
    return (tags[1] == _OCTETS or len(tags) >= 5 and set(tags[:5]) == {_INTEGER}
            or tags[1:3] == [_SEQUENCE, _OCTETS] and bool(_elements(inner[1][1])))


def is_signed_token(text: str) -> bool:
    """Whether the first of three parts is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decoded(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[dict]:
    """All secrets of a text, with their places in code points, sorted by start and then kind."""
    lower = text.encode().lower().decode()  # A-Z only, so places stay the same
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    hexadecimal = {m.span() for pattern in (_HEX, _HEX_KEY) for m in pattern.finditer(text) if m[0].startswith("30")}
    found += [(start, 3, stop) for start, stop in hexadecimal if (stop - start) % 2 == 0 and is_private_key(bytes.fromhex(text[start:stop]))]
    for match in _BASE64.finditer(text):
        for part in (0, 1):
            if is_private_key(_decoded(text[match.start(1):match.end(part)])):
                found.append((match.start(1), 3, match.end(part)))
                break
    found += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return [{"kind": KINDS[kind], "start": start, "stop": stop} for start, kind, stop in sorted(found)]


def _search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([secret_spans(text) if text else [] for text in batch.to_pylist()], _ARROW)


def secrets(text: Column | str) -> Column:
    """Column of the secrets in a text column: ``kind``, ``start`` and ``stop`` (code points, end exclusive).

    A null or empty text has none.  Spans of different kinds may overlap, as where a password is hexadecimal.
    """
    return F.arrow_udf(_search, SPANS)(text)


def _cut_out(text: str, spans: list[dict], mark: str) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += text[done:span["start"]], mark
        done = max(done, span["stop"])
    return "".join(parts) + text[done:]


def without_spans(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mark``; overlapping spans make one stretch.

    ``spans`` are sorted by start.  A null text stays null.
    """
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in columns:
            yield pa.array([_cut_out(one, found, mark) if found else one for one, found in zip(texts.to_pylist(), lists.to_pylist())], pa.string())

    return F.arrow_udf(cut, "string")(text, spans)
