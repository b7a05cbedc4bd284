"""Approximate nearest neighbours by inner product: probed lists, scanned adaptively.

Vectors are dealt to lists by their nearest centre, and a query scans the lists
whose centres are nearest to it.  All vectors are turned by one random rotation,
after which any few dimensions tell something about the whole distance.  A list
is scanned in blocks of columns: after each block a hypothesis test compares the
distance so far with what the query's current neighbours allow, and abandons the
candidates that would almost surely be too far away.  What survives is scored
exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import vectors
from ledgerflow.llm.tables import materialise

SAMPLE_ROWS = 20_000  # vectors that the centres are fitted on, at most
PROBED = 0.75  # share of the lists that a query scans
COLUMNS = 16  # of one block
CAUTION = 2.1  # of the test: standard deviations a candidate may be off
PART_ROWS = 1 << 14  # a longer list is scanned in parts
QUERY_ROWS = 1 << 16  # more queries pass a list in groups
FEW = 0.05  # share of candidates from which on they are followed one by one
_SCANNED = 1024  # rows of a list, at most, between two updates of the queries' bounds
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Lists:
    """Centres of the lists and the rotation of the scan."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, rounds: int = 8) -> Lists:
        draw = np.random.default_rng(7)
        rotation, _ = np.linalg.qr(draw.standard_normal((sample.shape[1], sample.shape[1])))
        different = np.unique(sample, axis=0)  # equal vectors would give equal centres, and empty lists
        centres = different[draw.permutation(len(different))[:count]].astype(np.float64)
        for _ in range(rounds):
            nearest = cls(centres, rotation).nearest(sample)
            for i in range(len(centres)):
                if (nearest == i).any():
                    centres[i] = sample[nearest == i].mean(axis=0)
        return cls(centres, rotation)

    def _distances(self, rows: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * rows @ self.centres.T

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        return self._distances(rows).argmin(axis=1)

    def probed(self, rows: np.ndarray, count: int, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """For each row the ``count`` nearest lists that are not empty, and as many
        more as it takes to have ``least`` candidates."""
        used = np.flatnonzero(sizes)
        order = used[np.argsort(self._distances(rows)[:, used], axis=1, kind="stable")]
        enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
        return [near[: max(count, n)].astype(np.int32) for near, n in zip(order, enough, strict=True)]


def _survivors(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that no block of columns rules out.

    All vectors are rotated; ``bounds`` holds the squared distance that a pair
    may have.
    """
    size = rows.shape[1]
    so_far = np.zeros((len(queries), len(rows)), np.float32)
    at: tuple[np.ndarray, np.ndarray] | None = None  # the pairs left, once they are few
    for start in range(0, size, COLUMNS):
        block = slice(start, start + COLUMNS)
        left, right = queries[:, block], rows[:, block]
        if at is None:
            so_far += (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        else:
            apart = left[at[0]] - right[at[1]]
            so_far = so_far + np.einsum("ij,ij->i", apart, apart)
        seen = min(size, start + COLUMNS)
        # At the end only the rounding of single precision is allowed for.
        share = seen / size * (1 + CAUTION / seen**0.5) ** 2 if seen < size else 1.001
        keep = so_far <= bounds * np.float32(share)
        if at is not None:
            at, so_far, bounds = (at[0][keep], at[1][keep]), so_far[keep], bounds[keep]
        elif seen == size or np.count_nonzero(keep) < FEW * keep.size:
            at = np.nonzero(keep)
            so_far, bounds = so_far[at], bounds[at]
    return at if at is not None else np.nonzero(so_far <= bounds)


def scan(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, count: int) -> np.ndarray:
    """(query, row, score) positions of up to ``count`` best rows for each query."""
    turned, asked = (rows @ rotation).astype(np.float32), (queries @ rotation).astype(np.float32)
    lengths, asked_lengths = (turned**2).sum(axis=1), (asked**2).sum(axis=1)
    worst = np.full(len(queries), -np.inf)  # score of each query's last neighbour so far
    best = np.zeros((0, 3))
    end = 0
    while end < len(rows):  # growing parts: the first few rows already give a bound
        start, end = end, min(len(rows), end + max(4 * count, min(end, _SCANNED)))
        part = slice(start, end)
        bounds = np.maximum(0, asked_lengths[:, None] + lengths[part] - 2 * worst[:, None]).astype(np.float32) + np.float32(1e-5)
        q, r = _survivors(asked, turned[part], bounds)
        r = r + start
        other = query_ids[q] != ids[r]
        q, r = q[other], r[other]
        score = np.einsum("ij,ij->i", queries[q], rows[r])
        best = np.concatenate([best, np.stack([q, r, score], axis=1)])
        best = best[np.lexsort((ids[best[:, 1].astype(np.int64)], -best[:, 2], best[:, 0]))]
        first = np.searchsorted(best[:, 0], np.arange(len(queries) + 1))
        place = np.arange(len(best)) - first[best[:, 0].astype(np.int64)]
        full = np.flatnonzero(np.diff(first) >= count)
        worst[full] = best[first[full] + count - 1, 2]
        best = best[place < count]
    return best


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = 20, probed: float = PROBED) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``count`` other
    rows with the largest inner products that the probed lists hold; fewer only if
    there are no more rows.

    Rows are (vec_id, embedding); see :func:`vectors.usable` for those left out,
    zero vectors among them.  Vectors must have one length.
    """
    rows = vectors.usable(rows, zero=False)
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = Lists.fit(vectors.matrix(sample["embedding"]).astype(np.float64), max(1, int(total**0.5 / 4)))
    shared, scanned = spark.sparkContext.broadcast(lists), math.ceil(len(lists.centres) * probed) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = shared.value.nearest(vectors.matrix(pa.chunked_array([batch["embedding"]])).astype(np.float64))
                yield pa.record_batch({**{c: batch[c] for c in ("vec_id", "embedding", "asks")}, "list": near.astype(np.int32)})

    kind = rows.schema["embedding"].dataType.simpleString()
    dealt = rows.select("vec_id", "embedding", is_query.alias("asks")).mapInArrow(deal, f"vec_id long, embedding {kind}, asks boolean, list int")
    dealt = materialise(dealt, "vector-lists")
    # One number for each list: into how many parts it is split.
    sizes = np.zeros(len(lists.centres), np.int64)
    for r in dealt.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    parts = F.array(*[F.lit(int(n) // PART_ROWS + 1) for n in sizes])
    groups = dealt.where("asks").count() // QUERY_ROWS + 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                asking = vectors.matrix(pa.chunked_array([batch["embedding"]])).astype(np.float64)
                probes = pa.array(shared.value.probed(asking, scanned, sizes, count + 1), pa.list_(pa.int32()))
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "lists": probes})

    def part_count(list_: Column) -> Column:
        return F.element_at(parts, list_ + 1)

    asked = dealt.where("asks").select("vec_id", "embedding").mapInArrow(probe, f"vec_id long, embedding {kind}, lists array<int>")
    asked = asked.withColumn("list", F.explode("lists")).drop("lists")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), part_count(F.col("list")) - 1)))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    base = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_count(F.col("list"))).cast("int"))
    base = base.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(base: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(base) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        base = base.sort_by("vec_id")
        ids, values = base["vec_id"].to_numpy(), vectors.matrix(base["embedding"]).astype(np.float64)
        query_ids, wanted = queries["vec_id"].to_numpy(), vectors.matrix(queries["embedding"]).astype(np.float64)
        found = []
        for at in range(0, len(wanted), 512):
            hits = scan(ids, values, query_ids[at : at + 512], wanted[at : at + 512], shared.value.rotation, count)
            found.append((query_ids[at + hits[:, 0].astype(np.int64)], ids[hits[:, 1].astype(np.int64)], hits[:, 2]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return vectors.best(vectors.meet(base.select("vec_id", "embedding", "list", "part", "group"), asked, ["list", "part", "group"], search, _FOUND), count)
