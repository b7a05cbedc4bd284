"""Remove long passages that occur more than once in a corpus.

Suffixes of the texts, as sequences of words, are grouped by a prefix, and each
group grows a subtree of its own.  Not every suffix is needed: of each window of
words the one whose first :data:`PREFIX` words hash lowest stands for the window,
and equal windows choose alike.  A phrase said over and over gives a suffix each time,
with the same windows; those that a task holds at once are repeats by that alone, and one
of them goes on.  A suffix whose prefix then occurs once is dropped before any text moves.
The others take along the words around them.

Sorted suffixes with the lengths of their common beginnings are the subtree: suffixes
that agree in r words are below one node of depth r.  A node repeats further to the
left where its suffixes also follow on equal words; both together give the repeats of
a full window.  Groups hold about :data:`GROUP_SUFFIXES` suffixes.  A prefix with more
is lengthened to the whole window, where suffixes need no subtree but only counting.
Equal windows that a task holds at once are repeats by that alone; only one of them goes
on to be counted with those of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import Words, hash_ranges, mix, raw_bytes, text_slices
from ledgerflow.llm.tables import materialise

WINDOW = 35
PREFIX = 8  # words
GROUP_SUFFIXES = 1 << 13
_SLICE = 1 << 19  # bytes of text that a task handles at once
_ROW = ["row_a", "row_b"]  # two hashes of id and text; equal rows share them and their repeats
_SUFFIX = "place int, lead int, start int, stop int, prefix long"


def choose_suffixes(hashes: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that stand for the windows of each text: the first word of their
    first window, their own first word, the end of their last window, and a hash of
    their prefix.  Text ``i`` has the words ``texts[i]`` to ``texts[i + 1]``."""
    size = min(PREFIX, window)
    ends = np.repeat(texts[1:], np.diff(texts))  # of each word's text
    windows = np.flatnonzero(np.arange(len(hashes)) + window <= ends)
    if not len(windows):
        return windows, windows, windows, np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - size + 1)
    keys = hash_ranges(hashes, at, at + size)
    # The lowest hash of each window's prefixes, the first of equal ones.
    lowest, step, width = keys >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), 1, window - size + 1
    while 2 * step <= width:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    if step < width:
        lowest = np.minimum(lowest[: step - width], lowest[width - step :])
    chosen = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(chosen)) - 1
    return windows[new], chosen[new], windows[last] + window, keys[chosen[new]]


def _nodes(suffixes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subtree of ``suffixes`` (a row of words each, of which ``lengths`` count):
    their order and how many words each has in common with the one before."""
    order = np.lexsort(suffixes.T[::-1]) if suffixes.shape[1] else np.arange(len(suffixes))
    differ = suffixes[order[1:]] != suffixes[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1]) if suffixes.shape[1] else np.zeros(len(differ), np.int64)
    return order, np.append(0, np.minimum(common, np.minimum(lengths[order[1:]], lengths[order[:-1]])))


def _below(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix the number of the node of this depth that it is below."""
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(common < depth)
    return node


def repeats_around(hashes: np.ndarray, first: np.ndarray, lead: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and from each suffix on belong to repeated windows.

    Suffix ``i`` starts ``lead[i]`` words into the words ``first[i]`` to ``first[i + 1]``.
    """
    start, after = first[:-1] + lead, np.diff(first) - lead
    padded = np.append(hashes, np.uint64(0))

    def around(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at = start[:, None] + steps
        return padded[np.where(np.arange(len(steps)) < lengths[:, None], at, len(hashes))]

    widest = window - min(PREFIX, window)
    right = _nodes(around(np.arange(window), after), after)
    left = _nodes(around(-1 - np.arange(widest), lead), lead)
    before, onward = np.zeros(len(lead), np.int64), np.zeros(len(lead), np.int64)
    for back in range(widest + 1):
        able = np.flatnonzero((lead >= back) & (after >= window - back))
        both = _below(*right, window - back)[able] * (len(lead) + 1) + _below(*left, back)[able]
        _, place, counts = np.unique(both, return_inverse=True, return_counts=True)
        again = able[counts[place] > 1]
        before[again] = back
        onward[again] = np.maximum(onward[again], window - back)
    return before, onward


def _equal(keys: np.ndarray) -> np.ndarray:
    """A number for each row of ``keys``, the same for equal rows."""
    return _below(*_nodes(keys, np.full(len(keys), keys.shape[1])), keys.shape[1])


def _range_keys(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """128 bits that tell ranges of words apart."""
    return np.stack([hash_ranges(hashes, start, stop), hash_ranges(mix(hashes), start, stop)], axis=1)


def settle_equal(hashes: np.ndarray, texts: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One suffix of those with the same windows, and the ranges of words (start, stop)
    that suffixes with copies cover, joined where they meet within a text.

    The windows of suffix ``i`` cover the words ``first[i]`` to ``end[i]``.
    """
    same = _equal(_range_keys(hashes, first, end))
    again = np.bincount(same)[same] > 1
    start, stop = first[again], end[again]
    opens = (start > np.append(-1, stop)[:-1]) | (np.diff(np.searchsorted(texts, start, "right"), prepend=-1) > 0)
    return np.sort(np.unique(same, return_index=True)[1]), start[opens], stop[np.append(opens, True)[1:]]


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after the other, and where each ends."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())], ends


def _passages(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The suffixes with the words around them, cut out of their texts."""
    asked = suffixes.groupBy(*_ROW).agg(F.collect_set(F.struct("place", "lead", "start", "stop", "prefix")).alias("asked"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                data, offsets = raw_bytes(part["text"])
                row, asked = pc.list_parent_indices(part["asked"]), pc.list_flatten(part["asked"])
                start, stop = (offsets[row.to_numpy()] + asked.field(name).to_numpy() for name in ("start", "stop"))
                out, ends = _pieces(data, start, stop - start)
                passages = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(out)]
                columns = {name: part[name].take(row) for name in _ROW} | {name: asked.field(name) for name in ("place", "lead", "prefix")}
                yield pa.record_batch(columns | {"passage": pa.Array.from_buffers(pa.binary(), len(row), passages)})

    return texts.join(asked, _ROW).mapInArrow(cut_out, "row_a long, row_b long, place int, lead int, prefix long, passage binary")


def _in_subtrees(passages: DataFrame, groups: int, window: int) -> DataFrame:
    """Repeated ranges of words (row, start, stop), found group by group."""

    def grow(group: pa.Table) -> pa.Table:
        hashes, counts, lead = [], [0], group["lead"].to_numpy().astype(np.int64)
        for batch in group.to_batches():
            for part in text_slices(batch, "passage", _SLICE):
                words = Words(part["passage"])
                hashes.append(words.hashes())
                counts.extend(np.diff(words.first))
        before, onward = repeats_around(np.concatenate(hashes), np.cumsum(counts), lead, window)
        found = np.flatnonzero(onward)
        at = (group["place"].to_numpy() + lead)[found]
        rows = {name: group[name].take(pa.array(found)) for name in _ROW}
        return pa.table(rows | {"start": (at - before[found]).astype(np.int32), "stop": (at + onward[found]).astype(np.int32)})

    dealt = passages.withColumn("group", F.pmod(F.xxhash64("prefix"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(grow, "row_a long, row_b long, start int, stop int")


def whole_windows(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The different windows of ``part``'s passages (start, key, check) with their copies
    in it, and without a key the words of each passage that windows with copies cover.

    All windows of a passage hold its suffix's prefix, so what they cover has no gaps.
    """
    words = Words(part["passage"])
    hashes = words.hashes()
    of = np.repeat(np.arange(len(part)), np.diff(words.first))
    at = np.flatnonzero(np.arange(len(hashes)) + window <= words.first[1:][of])
    of = of[at]
    start = part["place"].to_numpy()[of] + at - words.first[of]
    keys = _range_keys(hashes, at, at + window)
    node = _equal(keys)
    copies = np.bincount(node)[node]
    one = np.unique(node, return_index=True)[1]
    again = np.flatnonzero(copies > 1)
    low = again[np.diff(of[again], prepend=-1) > 0]
    high = again[np.diff(of[again], append=len(part)) > 0]
    rows = pa.array(np.append(of[one], of[low]))
    no_key = np.arange(len(rows)) >= len(one)
    columns = {name: part[name].take(rows) for name in _ROW}
    columns |= {"start": np.append(start[one], start[low]).astype(np.int32), "stop": (np.append(start[one], start[high]) + window).astype(np.int32)}
    for name, values in zip(("key", "check"), keys[one].view(np.int64).T, strict=True):
        columns[name] = pa.array(np.append(values, np.zeros(len(low), np.int64)), mask=no_key)
    return pa.record_batch(columns | {"copies": np.append(copies[one], copies[low])})


def _by_whole_windows(passages: DataFrame, window: int) -> DataFrame:
    """Repeated ranges of words (row, start, stop) around very frequent prefixes."""

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "passage", _SLICE):
                yield whole_windows(part, window)

    found = passages.mapInArrow(lengthen, "row_a long, row_b long, start int, stop int, key long, check long, copies long")
    found = materialise(found, "whole-windows")
    windows = found.where("key is not null")
    again = windows.groupBy("key", "check").agg(F.sum("copies").alias("n")).where("n > 1")
    elsewhere = windows.where("copies = 1").join(again, ["key", "check"], "left_semi")
    covered = [*_ROW, "start", "stop"]
    return found.where("key is null").select(*covered).union(elsewhere.select(*covered))


def _placed(part: pa.RecordBatch, of: np.ndarray, place: np.ndarray, lead: np.ndarray, start: np.ndarray, stop: np.ndarray, prefix: pa.Array) -> pa.RecordBatch:
    """Places in the texts ``of`` a part, with the hashes that name those texts."""
    columns = {name: part[name].take(pa.array(of)) for name in _ROW}
    columns |= {name: p.astype(np.int32) for name, p in (("place", place), ("lead", lead), ("start", start), ("stop", stop))}
    return pa.record_batch(columns | {"prefix": prefix})


def remove_repeats(
    documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document's words without those in
    a window of ``window`` words that also starts elsewhere, the same document
    included.  ``kept`` has them joined by single blanks.

    All copies of a passage are removed, judged on the input.  Null and empty
    texts have no words; rows that repeat are documents of their own.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("row_b"), "doc_id", "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                words = Words(part["text"])
                hashes = words.hashes()
                first, at, end, prefix = choose_suffixes(hashes, words.first, window)
                one, start, stop = settle_equal(hashes, words.first, first, end)
                first, at, end, prefix = first[one], at[one], end[one], prefix[one]
                of = np.searchsorted(words.first, first, "right") - 1
                begin = words.offsets[of]
                places = first - words.first[of], at - first, words.starts[first] - begin, words.ends[end - 1] - begin
                yield _placed(part, of, *places, pa.array(prefix.view(np.int64)))
                of = np.searchsorted(words.first, start, "right") - 1
                start, stop = start - words.first[of], stop - words.first[of]
                yield _placed(part, of, start, np.zeros_like(start), start, stop, pa.nulls(len(of), pa.int64()))

    # Rows without a prefix are settled repeats; their start and stop count words, not bytes.
    found = materialise(texts.mapInArrow(find, f"row_a long, row_b long, {_SUFFIX}"), "suffixes")
    suffixes, settled = found.where("prefix is not null"), found.where("prefix is null").select(*_ROW, "start", "stop")
    often = suffixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialise(suffixes.join(often, "prefix"), "shared-suffixes")
    groups = shared.count() // group_suffixes + 1
    trees = _in_subtrees(_passages(texts, shared.where(F.col("n") <= group_suffixes)), groups, window)
    counted = _by_whole_windows(_passages(texts, shared.where(F.col("n") > group_suffixes)), window)
    repeated = settled.union(trees).union(counted).groupBy(*_ROW).agg(F.collect_set(F.struct("start", "stop")).alias("repeated"))

    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                yield _kept(part, Words(part["text"]))

    return texts.join(repeated, _ROW, "left").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def _kept(part: pa.RecordBatch, words: Words) -> pa.RecordBatch:
    """The texts of a part without their ``repeated`` ranges of words."""
    count = len(words.starts)
    ranges = pc.list_flatten(part["repeated"])
    begin = words.first[pc.list_parent_indices(part["repeated"]).to_numpy()]
    covered = np.zeros(count + 1, np.int64)
    np.add.at(covered, begin + ranges.field("start").to_numpy(), 1)
    np.add.at(covered, begin + ranges.field("stop").to_numpy(), -1)
    keep = np.cumsum(covered)[:count] == 0
    n_kept = np.append(0, np.cumsum(keep))[words.first]
    # Copy each kept word with one byte after it, then turn those bytes into blanks.
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    out, ends = _pieces(np.append(words.data, np.uint8(32)), starts, sizes)
    out[ends - 1] = 32
    at = np.append(0, ends)[n_kept]
    drop = np.unique(at[1:][np.diff(at) > 0]) - 1  # the blank after a document's last word
    out = np.delete(out, drop)
    offsets = at - np.searchsorted(drop, at)
    kept = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])
    n_words = np.diff(words.first)
    return pa.record_batch({"doc_id": part["doc_id"], "n_words": n_words, "n_removed": n_words - np.diff(n_kept), "kept": kept})
