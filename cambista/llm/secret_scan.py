"""Secrets in texts: fixed formats, and random-looking strings found by their entropy.

A candidate string is judged by the Shannon entropy of sliding windows. The limit depends
on the characters that it is made of: sixteen different ones can't reach what sixty can. A
window's entropy follows from its character counts, which change by two characters per step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PLAIN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_JOINTS = re.compile(r"[+/_=-]+")
_HEX, _SINGLE = re.compile("[0-9a-f]+|[0-9A-F]+"), re.compile("[0-9a-z]+|[0-9A-Z]+")
WINDOW = 20
#: Bits per character that the best window must reach, by the characters of the string: hexadecimal
#: digits, letters of one case with digits, and all others. One random string in a hundred stays below.
LIMITS = {"hex": 2.9, "single": 3.35, "mixed": 3.6}
#: Strings that look random and are public: digests of nothing, placeholders, identifiers by format.
ALLOWED = (
    re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    re.compile(r"(?i)x+|0+"),
    re.compile(r"d41d8cd98f00b204e9800998ecf8427e|da39a3ee5e6b4b0d3255bfef95601890afd80709"),
    re.compile(r"(?i)[A-Z0-9+/_=-]*(abcdefghij|0123456789)[A-Z0-9+/_=-]*"),
)
#: Words that begin a placeholder, unless what follows them looks random.
_PLACEHOLDER = re.compile(r"(?i)(?:(?:example|sample|placeholder|changeme|your)[+/_=-]*)+")


def window_entropy(text: str, width: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any window of ``width`` characters."""
    width = min(width, len(text))
    if not width:
        return 0.0
    terms = [0.0] + [n * log2(n) for n in range(1, width + 1)]
    counts: dict[str, int] = {}
    for char in text[:width]:
        counts[char] = counts.get(char, 0) + 1
    inner = sum(terms[n] for n in counts.values())
    least = inner
    for gone, new in zip(text, text[width:]):
        if gone != new:
            n, m = counts[gone], counts.get(new, 0)
            inner += terms[n - 1] - terms[n] + terms[m + 1] - terms[m]
            counts[gone], counts[new] = n - 1, m + 1
            least = min(least, inner)
    return log2(width) - least / width


def _worded(text: str) -> bool:
    """Whether a string consists of words and numbers, as paths and names do."""
    pieces = _PLAIN.findall(text)
    if len(pieces) * 5 < len(text) or all(_PLAIN.fullmatch(part) for part in _JOINTS.split(text) if part):
        return True
    return len(pieces) * 3 <= len(text) and sum(p.isdigit() for p in pieces) < 2


def looks_random(text: str) -> bool:
    """Whether a candidate is a secret by its entropy and on no allow-list."""
    if m := _PLACEHOLDER.match(text):
        text = text[m.end():]
    if not text or _worded(text) or any(p.fullmatch(text) for p in ALLOWED):
        return False
    kind = "hex" if _HEX.fullmatch(text) else "single" if _SINGLE.fullmatch(text) else "mixed"
    return window_entropy(text) >= LIMITS[kind] * log2(min(len(text), WINDOW)) / log2(WINDOW)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of ``text`` in code points, by start, then kind.

    The kinds ``assign``, ``access`` and ``hex`` are fixed formats. ``entropy`` adds
    random-looking strings that overlap none of those.
    """
    if not text:
        return []
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX_RUN.finditer(text)]
    base = sorted((s, e) for _, s, e in found)
    at = reach = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][1])
            at += 1
        if reach <= m.start() and looks_random(m[0]):
            found.append(("entropy", m.start(), m.end()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def spelled(spans: list[tuple[str, int, int]]) -> str:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)``, one row per input row.

    Input: ``doc_id`` and ``text``; other columns are ignored whatever their names.
    ``spans`` is an array of ``(kind, start, end)`` in code points, end exclusive, by
    start. Null and empty texts have no spans. Repeated rows stay repeated.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long>>")
