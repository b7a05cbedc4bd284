"""Secrets in texts: known shapes, and strings that look random.

Three patterns find assignments, access keys and long hexadecimal strings.  On
top, every other long unbroken string goes through a battery of randomness
tests over the alphabet of its likely encoding: chi-squared uniformity of the
symbols, runs above and below the middle of the alphabet, and serial
correlation.  A string that passes is still reported only if the evidence
against ordinary writing is strong enough: its e-value is the likelihood of a
uniform string over that of ordinary text, which grows with length, and the
e-values of one document go through the e-BH rule, which bounds the expected
share of false reports at :data:`FALSE_SHARE` whatever the dependence between
them.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.columns import in_slices

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
PLACEHOLDER = "[SECRET]"

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Texts without any of these hold no span; Arrow tests a column at once.
_ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9A-Za-z+/_-]{20}"

FALSE_SHARE = 0.001
REJECT_RANDOM = 0.001

# Encodings from the narrowest alphabet to the widest.
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "upper": _UPPER,
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_INDEX = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}

# Letters a to z in ordinary writing, in percent.
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)
_STAY = 0.9  # Ordinary strings keep to one character class this often.


def _ordinary() -> dict[str, tuple[str, float]]:
    """Class and log-probability within the class of each character."""
    total = sum(_LETTERS)
    table = {c: ("digit", math.log(0.1)) for c in _DIGITS}
    table |= {c: ("mark", math.log(0.25)) for c in "+/-_"}
    for lower, upper, share in zip(_LOWER, _UPPER, _LETTERS, strict=True):
        table[lower] = ("lower", math.log(share / total))
        table[upper] = ("upper", math.log(share / total))
    return table


_ORDINARY = _ordinary()


def encoding_of(string: str) -> str | None:
    """The narrowest encoding whose alphabet holds the whole string."""
    symbols = set(string)
    return next((name for name, index in _INDEX.items() if symbols <= index.keys()), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str, encoding: str) -> tuple[float, float, float]:
    """P-values of the three tests for a uniform string over the encoding."""
    index, size, n = _INDEX[encoding], len(_INDEX[encoding]), len(string)
    values = [index[c] for c in string]
    counts: dict[int, int] = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    chi = sum(c * c for c in counts.values()) * size / n - n
    uniform = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n)) / math.sqrt(2))

    high = [v >= size / 2 for v in values]
    above = sum(high)
    below = n - above
    if not above or not below:
        return uniform, 0.0, 0.0
    mean = 2 * above * below / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in pairwise(high))
    runs_p = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0

    centre = sum(values) / n
    power = sum((v - centre) ** 2 for v in values)
    serial = sum((a - centre) * (b - centre) for a, b in pairwise(values)) / power
    return uniform, runs_p, _two_sided((serial + 1 / n) * math.sqrt(n))


def evidence(string: str, encoding: str) -> float:
    """Log e-value against ordinary writing: uniform over ordinary likelihood."""
    total, before = 0.0, None
    for c in string:
        kind, within = _ORDINARY[c]
        total -= within + math.log(0.25 if before is None else _STAY if kind == before else (1 - _STAY) / 3)
        before = kind
    return total - len(string) * math.log(len(ENCODINGS[encoding]))


def _random_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    tested = []
    for m in _LONG.finditer(text):
        string = m[0].rstrip("=")
        if any(start < m.end() and m.start() < end for start, end in taken):
            continue
        encoding = encoding_of(string)
        if encoding is None or string.isdigit():
            tested.append((-math.inf, m.start(), m.end()))
            continue
        passes = 3 * min(randomness(string, encoding)) >= REJECT_RANDOM
        tested.append((evidence(string, encoding) if passes else -math.inf, m.start(), m.end()))
    tested.sort(reverse=True)
    accepted = 0
    for k, (e, _, _) in enumerate(tested, 1):
        if e >= math.log(len(tested) / (k * FALSE_SHARE)):
            accepted = k
    return [("random", start, end) for _, start, end in tested[:accepted]]


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += _random_spans(text, [s[1:] for s in found])
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str) -> str:
    """The text with each secret, overlapping ones together, replaced."""
    parts, done = [], 0
    for _, start, end in spans_of(text):
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _suspects(texts: pa.Array) -> list[bool]:
    return pc.match_substring_regex(pc.fill_null(texts, ""), _ANY).to_pylist()


def _spans(texts: pa.Array) -> pa.Array:
    rows = [
        [{"kind": k, "start": s, "end": e} for k, s, e in spans_of(text.as_py())] if suspect else []
        for text, suspect in zip(texts, _suspects(texts), strict=True)
    ]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def _redacted(texts: pa.Array) -> pa.Array:
    return in_slices(_redacted_slice, texts)


def _redacted_slice(texts: pa.Array) -> pa.Array:
    rows = [redacted(t.as_py()) if suspect else t.as_py() for t, suspect in zip(texts, _suspects(texts), strict=True)]
    return pa.array(rows, pa.string())


def find_secrets(text: Column | str) -> Column:
    """Array of (kind, start, end) for each text; empty for null and empty texts."""
    return F.arrow_udf(_spans, SPANS)(text)


def redact_secrets(text: Column | str) -> Column:
    """Each text with its secrets replaced by :data:`PLACEHOLDER`; null stays null."""
    return F.arrow_udf(_redacted, "string")(text)
