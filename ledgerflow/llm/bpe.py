"""Byte-level BPE encoding and decoding with a published vocabulary file.

A word's merges are found with a segment tree over its adjacent pairs: each
leaf holds a pair's merge rank, so the root names the lowest rank and, among
equals, the leftmost pair.  Merging it changes three leaves, which are updated
in logarithmic time, until no pair can be merged.  Many words are merged side
by side, one row of a numpy array each; every task remembers the words it has
met, so a word costs its merges once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerflow.llm.columns import text_slices

# Unicode's white space, spelt out because the two pattern engines disagree on \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers that Unicode got after version 16, which the published
# tokenizers take for symbols.
_NEWER = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# Pieces that merges never cross, and longer stretches made of whole pieces.
_OLDER = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_ALL = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{_NEWER}]]+| ?[\p{{N}}--[{_NEWER}]]+| ?[^{_SPACE}[\p{{L}}\p{{N}}--[{_NEWER}]]]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+",
    regex.V1,
)
_STRETCHES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
def pieces_of(text: str) -> list[str]:
    """The pieces of a text; they join up to it."""
    return (_OLDER if not text or max(text) < "\u0558" else _ALL).findall(text)


REMEMBERED = 1_000_000  # stretches a task keeps
_NONE = np.iinfo(np.int32).max
_CELLS = 1 << 15  # leaves of one block of trees, so that it stays in the CPU's cache
_WIDEST = 256  # longer words are merged one by one
_SLICE = 1 << 20  # bytes of text encoded at a time


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if
    it is printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Merge ranks and byte strings of a byte-level BPE vocabulary."""

    first: np.ndarray  # id of each single byte
    pairs: np.ndarray  # mergeable pairs, left id << 32 | right id, sorted
    ranks: np.ndarray  # their ranks
    merged: np.ndarray  # id that the pair of each rank becomes
    strings: list[bytes]  # bytes of each id
    special: dict[str, int]  # strings that are one token wherever they stand
    digest: str  # of the file
    _lookup: dict[int, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        spec = json.loads(text)
        ids, symbols = spec["model"]["vocab"], byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            strings[i] = bytes(symbols[c] for c in token)
        for token, i in special.items():
            strings[i] = token.encode()
        first = np.zeros(256, np.int64)
        for symbol, byte in symbols.items():
            first[byte] = ids[symbol]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        ranks = np.argsort(pairs, kind="stable")
        return cls(first, pairs[ranks], ranks, np.array([ids[a + b] for a, b in merges], np.int64), strings, special, hashlib.sha256(text.encode()).hexdigest())

    def lookup(self) -> dict[int, int]:
        """Rank by pair, for single look-ups."""
        if not self._lookup:
            self._lookup.update(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
        return self._lookup

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; -1 if it can't be merged."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def _merge_block(words: list[bytes], width: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words of at most ``width`` bytes, a power of two: all in a
    row, and how many each word has.

    ``tree[w, width + i]`` is the leaf of the pair that starts at symbol ``i``:
    rank * width + i, so that a smaller value is a lower rank or further left.
    """
    count = len(words)
    sizes = np.array([len(w) for w in words])
    inside = np.arange(width) < sizes[:, None]
    ids = np.zeros((count, width), np.int64)
    ids[inside] = vocabulary.first[np.frombuffer(b"".join(words), np.uint8)]
    after = np.tile(np.arange(1, width + 1), (count, 1))
    before = np.tile(np.arange(-1, width - 1), (count, 1))

    tree = np.full((count, 2 * width), _NONE, np.int32)
    row, at = np.nonzero(inside[:, 1:])
    ranks = vocabulary.rank(ids[row, at], ids[row, at + 1])
    tree[row, width + at] = np.where(ranks < 0, _NONE, ranks * width + at)
    level = width // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        level //= 2

    def pair_leaf(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = vocabulary.rank(ids[rows, left], ids[rows, right])
        return np.where(ranks < 0, _NONE, ranks * width + left)

    rows = np.flatnonzero(tree[:, 1] != _NONE)
    while len(rows):
        best = tree[rows, 1]
        at = best % width
        gone, left = after[rows, at], before[rows, at]
        right = after[rows, gone]
        ids[rows, at] = vocabulary.merged[best // width]
        inside[rows, gone] = False
        after[rows, at] = right
        more, less = right < sizes[rows], left >= 0
        before[rows[more], right[more]] = at[more]
        tree[rows, width + gone] = _NONE
        tree[rows, width + at] = _NONE
        tree[rows[more], width + at[more]] = pair_leaf(rows[more], at[more], right[more])
        tree[rows[less], width + left[less]] = pair_leaf(rows[less], left[less], at[less])
        nodes = [width + gone, width + at, width + np.where(less, left, at)]
        for _ in range(width.bit_length() - 1):
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        rows = rows[tree[rows, 1] != _NONE]
    return ids[inside].astype(np.int32), inside.sum(axis=1)


def _merge_long(word: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """The same for one long word, over plain lists: no per-call numpy cost."""
    ids = vocabulary.first[np.frombuffer(word, np.uint8)]
    size, width = len(ids), 1 << (len(ids) - 1).bit_length()
    ranks = vocabulary.rank(ids[:-1], ids[1:])
    none = np.iinfo(np.int64).max
    leaves = np.full(width, none, np.int64)
    leaves[: size - 1] = np.where(ranks < 0, none, ranks * width + np.arange(size - 1))
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree = [none, *chain.from_iterable(level.tolist() for level in reversed(levels))]
    ids, after, before = ids.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
    lookup, merged = vocabulary.lookup(), vocabulary.merged.tolist()

    def put(at: int, rank: int | None) -> None:
        node = width + at
        tree[node] = none if rank is None else rank * width + at
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != none:
        rank, at = divmod(tree[1], width)
        gone, left = after[at], before[at]
        right = after[gone]
        ids[at], ids[gone], after[at] = merged[rank], -1, right
        put(gone, None)
        if right < size:
            before[right] = at
        put(at, lookup.get(ids[at] << 32 | ids[right]) if right < size else None)
        if left >= 0:
            put(left, lookup.get(ids[left] << 32 | ids[at]))
    return np.array([i for i in ids if i >= 0], np.int32)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids (int32) of each word, by its merges in order of rank, then position."""
    out = [b""] * len(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    stop = int(np.searchsorted(sizes[order], 0, "right"))
    width = 2
    while stop < len(words):
        start, stop = stop, int(np.searchsorted(sizes[order], width, "right"))
        for at in range(start, stop, _CELLS // width):
            block = order[at : min(stop, at + _CELLS // width)].tolist()
            ids, counts = _merge_block([words[i] for i in block], width, vocabulary)
            ends = (4 * np.cumsum(counts)).tolist()
            ids = ids.tobytes()
            for i, first, last in zip(block, [0, *ends], ends, strict=False):
                out[i] = ids[first:last]
        width *= 2
        if width > _WIDEST:
            for i in order[stop:].tolist():
                out[i] = _merge_long(words[i], vocabulary).tobytes()
            break
    return out


class Encoder:
    """Encodes texts, remembering the stretches it has met."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.known: dict[str, bytes] = {}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _learn(self, stretches: set[str]) -> None:
        """Merge all pieces of the stretches together and keep their ids."""
        if len(self.known) > self.remembered:  # what came first is frequent, the rest mostly occurs once
            self.known = dict(islice(self.known.items(), self.remembered // 2))
        new = [s for s in stretches if s not in self.known]
        blank = {s for s in new if s.isspace()}  # each is one piece
        new = [s for s in new if s not in blank]
        # One search over all stretches: a line feed between them is a piece of its own.
        pieces = pieces_of("\n".join(new))
        distinct = [p for p in {*pieces, *blank} if p not in self.known]
        self.known.update(zip(distinct, merge_words([p.encode() for p in distinct], self.vocabulary), strict=True))
        ids = self.known
        found, at = [None if p == "\n" else ids[p] for p in pieces], 0
        found.append(None)
        for stretch in new:
            end = found.index(None, at)
            self.known[stretch] = found[at] if end == at + 1 else b"".join(found[at:end])
            at = end + 1

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of int32 ids for each text."""
        split, seen = [], set()
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            found = [_STRETCHES.findall(part) for part in parts[::2]]
            split.append((found, parts[1::2]))
            seen.update(*found)
        if len(self.known) > self.remembered or not seen <= self.known.keys():
            self._learn(seen)
        known, rows = self.known, []
        for found, specials in split:
            row = b"".join(map(known.__getitem__, found[0]))
            for name, rest in zip(specials, found[1:], strict=True):
                row += np.int32(self.vocabulary.special[name]).tobytes() + b"".join(map(known.__getitem__, rest))
            rows.append(row)
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def _encoder(vocabulary: Vocabulary, remembered: int) -> Encoder:
    """The worker's encoder for a vocabulary and memory limit, which outlives a
    task.  A worker keeps one at a time."""
    key = (vocabulary.digest, remembered)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary, remembered)
    return _ENCODERS[key]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the corpus) to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names; only the driver reads it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary.from_json(file.read()))


def encode(text: Column | str, vocabulary: Broadcast, remembered: int = REMEMBERED) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts have none.

    A special token's string in a text becomes that token.  Each Python worker
    remembers about ``remembered`` stretches of text, some 200 bytes each; fewer
    leave more memory to others and cost time.
    """

    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary.value, remembered)
        slices = text_slices(pa.record_batch({"text": texts}), "text", _SLICE)
        parts = [encoder.encode([t or "" for t in part["text"].to_pylist()]) for part in slices]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def _texts_of(rows: pa.ListArray, strings: pa.BinaryArray) -> pa.Array:
    """Join the strings of each row's ids; the last string is that of unknown ids."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(), dtype=np.int64)
    ids = pc.fill_null(rows.flatten(), -1).to_numpy()
    last = len(strings) - 1
    joined = strings.take(pa.array(np.where((ids >= 0) & (ids < last), ids, last)))
    if not len(joined):
        return pa.array([""] * len(rows), pa.string())
    # The joined strings lie one after another, so the texts are longer slices of the same bytes.
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[np.append(0, ends)]
    texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), joined.buffers()[2]])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # broken UTF-8
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _decoded(rows: pa.ListArray, strings: pa.BinaryArray) -> pa.Array:
    """The text of each id list, a few hundred rows at a time, which bounds the memory."""
    parts = [_texts_of(rows.slice(at, 256), strings) for at in range(0, len(rows), 256)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def decode(ids: Column | str, vocabulary: Broadcast) -> Column:
    """The text of each id list, special tokens included; null gives empty text.

    Ids outside the vocabulary are skipped, broken UTF-8 becomes U+FFFD.
    """

    def run(rows: pa.Array) -> pa.Array:
        return _decoded(rows, pa.array([*vocabulary.value.strings, b""], pa.binary()))

    return F.arrow_udf(run, "string")(ids)


def round_trip(documents: DataFrame, vocabulary: Broadcast, text: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """``documents`` with the token ids of each whole text (``ids``) and the text
    that these decode to (``decoded``); see :func:`encode` and :func:`decode`.

    Rows come back in small batches, so a task's memory does not depend on how
    many rows Spark hands it at once.  ``documents`` has no columns of these names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value, remembered)
        strings = pa.array([*vocabulary.value.strings, b""], pa.binary())
        for batch in batches:
            for part in text_slices(batch, text, _SLICE):
                ids = encoder.encode([t or "" for t in part[text].to_pylist()])
                yield pa.record_batch([*part.columns, ids, _decoded(ids, strings)], [*part.schema.names, "ids", "decoded"])

    schema = StructType([*documents.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return documents.mapInArrow(run, schema)
