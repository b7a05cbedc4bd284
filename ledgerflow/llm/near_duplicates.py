"""Group near-duplicate documents: SuperMinHash, banding, verification, union.

A document is its set of shingles, runs of a few words.  Its SuperMinHash
signature has a register per hash; each shingle visits the registers in a random
order of its own and leaves rising values, so that the visits can stop once no
register can fall any more, and the registers vary less than those of
independent hashes.  Documents that agree in a whole band of registers are
candidates.  Candidates that hang together are compared on their full sets, and
the links found give the groups.

Documents with equal sets are one node from the start.  Within a group of
candidates each comparison is of one document with all that are not yet tied to
anything, so a group of alike documents takes about one pass, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import Words, hash_ranges, mix, text_slices
from ledgerflow.llm.components import components
from ledgerflow.llm.tables import materialise

SIMILARITY = 80  # percent of the union that two sets must share
SHINGLE = 5  # words
# Two sets that share 80 % of their union agree in no band once in 350,000 times.
BANDS, BAND_SIZE = 42, 6
PART_DOCUMENTS = 4000  # candidates compared in one task
_SLICE = 1 << 19


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, as hashes in order, and where each text's begin.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = Words(texts)
    hashes, counts = words.hashes(fold_case=True), np.diff(words.first)
    document = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes))
    ends = np.minimum(at + size, words.first[1:][document])
    whole = (ends - at == size) | (at == words.first[document]) & (counts[document] < size)
    shingles, document = hash_ranges(hashes, at[whole], ends[whole]), document[whole]
    order = np.lexsort((shingles, document))
    shingles, document = shingles[order], document[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[new], np.searchsorted(document[new], np.arange(len(counts) + 1))


def set_digests(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    running = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))
    return mix(running[first[1:]] - running[first[:-1]] + np.diff(first).astype(np.uint64))


def super_minhash(shingles: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """SuperMinHash signatures (sets x registers) of up to 256 registers.

    A value is the step of the visit in the upper 8 bits and a random fraction
    below.  Empty sets keep the highest value everywhere.
    """
    values = np.full((len(first) - 1, registers), np.iinfo(np.uint32).max, np.uint32)
    flat = values.reshape(-1)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # The registers each shingle has yet to visit, in the order of its shuffle so far.
    order = np.tile(np.arange(registers, dtype=np.uint8), (len(shingles), 1))
    for step in range(registers):
        if not len(shingles):
            break
        draw = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (step + 1) % (1 << 64)))
        row = np.arange(len(shingles))
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers - step)).astype(np.int64)
        visited = order[row, pick]
        order[row, pick] = order[:, step]
        np.minimum.at(flat, document * registers + visited, (np.uint32(step) << np.uint32(24)) | (draw >> np.uint64(40)).astype(np.uint32))
        # Later visits leave at least step + 1: sets below that everywhere are done.
        busy = (values.max(axis=1) >> np.uint32(24) > step)[document]
        if np.count_nonzero(busy) < 0.7 * len(busy):
            shingles, document, order = shingles[busy], document[busy], order[busy]
    return values


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band of registers (sets x bands)."""
    parts = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def sign(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, node, bands) of (doc_id, text) rows; ``node`` is the
    digest of the set, null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                shingles, first = shingle_sets(part["text"], size)
                counts = np.diff(first)
                keys = band_keys(super_minhash(shingles, first, BANDS * BAND_SIZE), BANDS).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
                node = pa.array(set_digests(shingles, first).view(np.int64), mask=counts == 0)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": counts, "node": node, "bands": bands})

    return documents.mapInArrow(run, "doc_id long, n_shingles long, node long, bands array<long>")


def linked(shingles: np.ndarray, first: np.ndarray, similarity: int) -> np.ndarray:
    """For each set the position of a set that it is linked with, directly or
    over others; sets of one component get the same one."""
    counts = np.diff(first)
    _, names = np.unique(shingles, return_inverse=True)
    marked = np.zeros(names.max(initial=0) + 1, bool)
    root = np.arange(len(counts))
    left = np.argsort(counts, kind="stable")  # sets not tied to anything yet, by size
    members = [names[first[i] : first[i + 1]] for i in range(len(counts))]
    while len(left) > 1:
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            i = waiting.pop()
            low = np.searchsorted(counts[left], -(-counts[i] * similarity // 100))
            high = np.searchsorted(counts[left], counts[i] * 100 // similarity, "right")
            near = left[low:high]
            if not len(near):
                continue
            marked[members[i]] = True
            ends = np.cumsum(counts[near])
            both = np.add.reduceat(marked[np.concatenate([members[k] for k in near])], ends - counts[near], dtype=np.int64)
            marked[members[i]] = False
            hit = 100 * both >= similarity * (counts[i] + counts[near] - both)
            if hit.any():
                root[near[hit]] = start
                waiting += near[hit].tolist()
                left = np.concatenate([left[:low], near[~hit], left[high:]])
    return root


def _verified(candidates: DataFrame, documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (a, b) between candidate nodes, enough to connect all that hang together.

    ``candidates`` has (doc_id, node, component).  A component that is too large
    for a task is split into parts, and each pair of parts gets a task.
    """
    counted = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) * 2 / PART_DOCUMENTS).alias("parts"))
    split = candidates.join(counted, "component").withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    split = split.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    texts = split.join(documents, "doc_id")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    texts = texts.select("component", "node", "part", "parts", "text", other)
    texts = texts.where("parts = 1 or part != other")  # parts meet in pairs, which covers each part itself
    texts = texts.select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "text")

    def verify(group: pa.Table) -> pa.Table:
        nodes, sets = [], []
        for batch in group.to_batches():
            for part in text_slices(batch, "text", _SLICE):
                shingles, first = shingle_sets(part["text"], size)
                right = set_digests(shingles, first).view(np.int64) == part["node"].to_numpy()
                for i in np.flatnonzero(right):  # an id may stand for several texts
                    nodes.append(part["node"][int(i)].as_py())
                    sets.append(shingles[first[i] : first[i + 1]])
        nodes, at = np.unique(np.array(nodes, np.int64), return_index=True)
        sets = [sets[i] for i in at]
        first = np.cumsum([0, *map(len, sets)])
        root = linked(np.concatenate([np.zeros(0, np.uint64), *sets]), first, similarity)
        tied = root != np.arange(len(root))
        return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})

    return texts.groupBy("component", "low", "high").applyInArrow(verify, "a long, b long")


def near_duplicates(
    documents: DataFrame, size: int = SHINGLE, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of each document.

    Two documents are linked if their sets of ``size``-word shingles share at
    least ``similarity`` percent of their union; A-Z count as a-z.  A group is all
    that can be reached over links, named by its smallest doc_id.  Documents
    without words are linked with nothing.  Rows that repeat are copies.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialise(sign(texts, size), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    entries = materialise(nodes.select("node", F.explode("bands").alias("band")), "bands")
    buckets = entries.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = components(entries.join(buckets, "band").select(F.col("node").alias("a"), "b"))
    first = materialise(signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    links = _verified(candidates.join(first, "node"), texts, size, similarity)
    groups = first.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "component").select("node", "component_id")
    return signed.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
