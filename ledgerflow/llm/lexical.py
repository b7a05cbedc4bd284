"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are taken in blocks.  A block's signature is a matrix of bits with a
column for each document and a row for each place that a term can be hashed to; the
rows of a term's places, combined by AND, mark all documents that hold the term and
a few that don't.  Further signatures hold only the terms that a document repeats.
For a query, the marked documents' weights are added up row by row, which gives each
document an upper bound of its score.  Only documents whose bound reaches the score
of the worst hit so far are scored, from their own terms.

Scores are integers; see :func:`search`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import Words, distinct, mix, text_slices
from ledgerflow.llm.tables import materialise

# Everything below U+0080 but digits and letters separates terms.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SATURATION = 20  # how much a document's length dampens repeated terms
LENGTH_SHARE = 50  # percent of the dampening that depends on the length
QUERY_BYTES = 4 << 20  # of query texts that one pass over the documents serves
PLACES = 3  # of a term in a signature
BITS_A_TERM = 8  # rows of a signature for each term of a document
REPEATS = (1, 2, 4, 8)  # a signature each for terms that occur at least so often


@dataclass(frozen=True)
class Queries:
    """Terms of some queries: those of ``ids[i]`` are ``terms[first[i] : first[i + 1]]``,
    places in ``hashes`` (sorted)."""

    ids: list
    hashes: np.ndarray
    terms: np.ndarray
    first: np.ndarray


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts, SEPARATORS)
    return words, words.hashes(fold_case=True)


def _queries(ids: list, texts: pa.Array) -> Queries:
    words, hashes = _terms(texts)
    own = [np.unique(hashes[a:b]) for a, b in zip(words.first, words.first[1:], strict=False)]
    every = np.unique(hashes)
    found = np.concatenate([np.searchsorted(every, o) for o in own]) if own else np.zeros(0, np.int64)
    return Queries(ids, every, found.astype(np.int64), np.cumsum([0, *map(len, own)]))


def factor(repeats: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a score, times its weight."""
    return 1_000_000_000 * repeats // (1000 * repeats + SATURATION * damping)


class Block:
    """Some documents: their terms with how often each occurs, and the signatures."""

    def __init__(self, words: Words, hashes: np.ndarray, documents: int, terms: int):
        lengths = np.diff(words.first)
        self.count = len(lengths)
        self.damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(terms, 1)
        owner = np.repeat(np.arange(self.count), lengths)
        # One key per document and term, so that a document's terms can be looked up.
        keys, first, place = distinct(self._key(owner, hashes))
        order = np.argsort(keys)
        repeats = np.bincount(place, minlength=len(keys))
        self.keys, self.repeats = keys[order], repeats[order]
        self.most = np.zeros(self.count, np.int64)
        np.maximum.at(self.most, owner[first], repeats)
        self.signatures = []
        for least in REPEATS:
            often = first[repeats >= least]
            self.signatures.append(self._signature(hashes[often], owner[often]))

    @staticmethod
    def _key(document: np.ndarray, term: np.ndarray) -> np.ndarray:
        return mix(term + mix(document.astype(np.uint64) + np.uint64(1)))

    def _signature(self, terms: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Bits by row and document.  The document with the most terms sets the number
        of rows, within bounds."""
        most = np.bincount(owner, minlength=1).max() if len(owner) else 1
        rows = 1 << int(np.clip(math.ceil(math.log2(max(BITS_A_TERM * most, 1))), 6, 14))
        bits = np.zeros((rows, self.count), bool)
        for row in self._rows(terms, rows):
            bits[row, owner] = True
        return np.packbits(bits, axis=1)

    @staticmethod
    def _rows(terms: np.ndarray, rows: int) -> list[np.ndarray]:
        return [((terms >> np.uint64(16 * i)) % np.uint64(rows)).astype(np.int64) for i in range(PLACES)]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document's score is above its bound."""
        total = np.zeros(self.count)
        below = np.zeros(self.count)
        for i, signature in enumerate(self.signatures):
            slices = [signature[row] for row in self._rows(terms, len(signature))]
            marked = np.unpackbits(np.bitwise_and.reduce(slices), axis=1, count=self.count)
            # A term that is in no further signature occurs less often than those there.
            at_most = np.minimum(REPEATS[i + 1] - 1, self.most) if i + 1 < len(REPEATS) else self.most
            reached = factor(np.maximum(at_most, 1), self.damping).astype(float)
            total += (weights @ marked.astype(np.float32)) * np.maximum(reached - below, 0)
            below = np.maximum(reached, below)
        return total * (1 + 1e-5)  # the sums are rounded

    def scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        if not len(self.keys):
            return np.zeros(len(documents), np.int64)
        keys = self._key(documents[:, None], terms[None, :])
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        repeats = np.where(self.keys[at] == keys, self.repeats[at], 0)
        return (weights * factor(repeats, self.damping[documents][:, None])).sum(axis=1)


def _statistics(documents: DataFrame, hashes: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each of the terms ``hashes``
    the number of documents that hold it."""
    shared = documents.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        holding, filled, total = np.zeros(len(wanted) + 1, np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, found = _terms(part["text"])
                lengths = np.diff(words.first)
                filled, total = filled + np.count_nonzero(lengths), total + len(found)
                if len(wanted):
                    at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                    known = wanted[at] == found
                    owner = np.repeat(np.arange(len(lengths)), lengths)[known]
                    once = np.unique(owner * len(wanted) + at[known])
                    holding += np.bincount(once % len(wanted), minlength=len(holding))
        used = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.concatenate([[-1, -2], used]), "n": np.concatenate([[filled, total], holding[used]])})

    # At most one row per term of the queries, however many documents there are.
    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in counted}
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(hashes))], np.int64)


def _search(documents: DataFrame, queries: Queries, count: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query."""
    filled, total, holding = _statistics(documents, queries.hashes)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((queries, weight))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        spans = [slice(a, b) for a, b in zip(queries.first, queries.first[1:], strict=False)]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in spans]  # scores and ids
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                block = Block(*_terms(part["text"]), filled, total)
                for i, span in enumerate(spans):
                    terms = queries.terms[span]
                    hashes, weights = queries.hashes[terms], weight[terms]
                    if len(terms):
                        best[i] = _better(block, ids, hashes, weights, *best[i], count)
        for i, (scores, ids) in enumerate(best):
            if len(ids):
                yield pa.record_batch({"query": np.full(len(ids), i), "doc_id": ids, "score": scores})

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(scan, "query long, doc_id long, score long")


def _better(block: Block, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, found: np.ndarray, count: int):
    """The best ``count`` of the hits so far and a block's documents."""
    bounds = block.bounds(terms, weights.astype(np.float32))
    worst = scores[count - 1] if len(scores) == count else 1
    left = np.flatnonzero(bounds >= worst)
    # The most promising documents come first: they raise the score to be reached.
    left = left[np.argsort(-bounds[left], kind="stable")]
    at, size = 0, 2 * count
    while at < len(left):
        some = left[at : at + size]
        some = some[bounds[some] >= worst]
        if not len(some):
            break
        exact = block.scores(some, terms, weights)
        scores, found = np.concatenate([scores, exact[exact > 0]]), np.concatenate([found, ids[some[exact > 0]]])
        order = np.lexsort((found, -scores))[:count]
        scores, found = scores[order], found[order]
        worst = scores[count - 1] if len(scores) == count else 1
        at, size = at + size, 2 * size
    return scores, found


def search(documents: DataFrame, queries: DataFrame, count: int = 50, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``count`` best documents of each query.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  A term that occurs ``tf`` times in a document adds its weight times
    ``10**9 * tf div (1000 * tf + SATURATION * m)``, where ``m`` grows with the length of
    the document, and rare terms weigh more.  Documents without a term of the query are
    no hits; equal scores go by doc_id.  Null texts have no terms, documents without an
    id are not found, and equal queries get equal answers.

    The queries' texts are handled in groups of about :data:`QUERY_BYTES`, which bounds
    what is broadcast; each group reads the documents twice.
    """
    spark = documents.sparkSession
    kind = queries.schema[query_id].dataType.simpleString()
    schema = f"query_id {kind}, rank int, doc_id long, score long"
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = materialise(queries.select(F.col(query_id).alias("id"), F.col(query).alias("text")), "queries")
    groups = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    answers = spark.createDataFrame([], schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for group in range(groups):
        table = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not len(table):
            continue
        ids = table["id"].to_pylist()
        found = _search(rows, _queries(ids, pa.concat_arrays(table["text"].chunks)), count)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, query_id {kind}")
        top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        answers = answers.union(top.join(names, "query").select("query_id", "rank", "doc_id", "score"))
    return answers
