"""Arrow text columns seen as numpy arrays: bytes, words and their hashes.

Tasks receive texts as Arrow columns.  The functions here find words and hash
words, word pairs or word windows for a whole column at once, so no Python loop
runs per word.  Hashes depend on the content only and agree between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
# Texts are handled in slices of about this many bytes, which bounds the
# memory of a task however many rows an Arrow batch has.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch whose ``column`` holds about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # Arrow's memory and numpy's
        pool.release_unused()  # workers live on, so freed memory goes back


def in_slices(run: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """``run`` over a text column, a slice at a time, as one column."""
    parts = [run(part["text"]) for part in text_slices(pa.record_batch({"text": texts}), "text")]
    return pa.concat_arrays(parts) if parts else run(texts)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """At least ``count`` powers of ``base`` modulo 2**64, kept between calls."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        powers = np.full((count >> 16 << 16) + (1 << 16), base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``, equal for equal contents.

    A polynomial over the values modulo 2**64, read off one running sum.
    """
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values))[: len(values)], out=running[1:])
    return mix((running[ends] - running[starts]) * _powers(_INVERSE, len(values))[starts] + (ends - starts).astype(np.uint64))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values in order of appearance, where each appears first, and
    for every element the place of its value."""
    places, values = pd.factorize(hashes)
    first = np.empty(len(values), np.int64)
    first[places[::-1]] = np.arange(len(places))[::-1]
    return values, first, places


class Words:
    """The words of a text column: maximal runs of bytes that are no ``separators``,
    by default no white space.

    ``starts`` and ``ends`` are byte positions in ``data``; row ``i`` holds the
    words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACES):
        self.data, self.offsets = raw_bytes(texts)
        is_space = np.zeros(256, bool)
        is_space[list(separators)] = True
        inside = ~is_space[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        if len(self.data):  # a word never runs on into the next row
            edge = self.offsets[1:-1]
            at = edge[edge < len(self.data)]
            opens[at] = inside[at]
            at = edge[edge > 0] - 1
            closes[at] = inside[at]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; with ``fold_case`` A-Z count as a-z.

        Every byte is mixed with its place in the word before all are added up, so
        long regular words differ like any others.
        """
        symbols = _SYMBOLS.copy()
        if fold_case:
            symbols[65:91] = symbols[97:123]
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        places = np.zeros(len(self.data), np.uint64)
        places[self.starts] = self.starts
        places = np.arange(len(self.data), dtype=np.uint64) - np.maximum.accumulate(places)
        running = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(mix(symbols[self.data] + places * np.uint64(_BASE)), out=running[1:])
        return mix(running[self.ends] - running[self.starts] + (self.ends - self.starts).astype(np.uint64))
