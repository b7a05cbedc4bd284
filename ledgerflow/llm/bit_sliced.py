"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers.  A block of rows is stored as bitmaps: one
for each bit of each dimension, with a bit per row.  A query's scores for all
rows are a sum of those slices, shifted by the bits of the query's components;
the sum is built with bitmap arithmetic alone, three slices of equal weight
making one of the same and one of double weight.  The top rows are then selected
from the most significant slice of the sum downward, and rows that tie at the
boundary are settled by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import vectors

BLOCK_ROWS = 1 << 14  # vectors of one index block
BLOCK_QUERIES = 1 << 12  # queries that one task runs against a block
_FOUND = "query_id long, vec_id long, score long"


class BitSlicedIndex:
    """Bitmaps of a block of integer vectors (rows x dimensions)."""

    def __init__(self, values: np.ndarray):
        self.rows, self.lowest = len(values), int(values.min(initial=0))
        raised = (values - self.lowest).astype(np.uint64)
        self.bits = max(1, int(raised.max(initial=0)).bit_length())
        words = -(-self.rows // 64)
        self.slices = np.zeros((values.shape[1], self.bits, words), np.uint64)
        for bit in range(self.bits):
            packed = np.packbits((raised >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1, bitorder="little")
            self.slices[:, bit].view(np.uint8)[:, : packed.shape[1]] = packed
        self.all = np.zeros(words, np.uint64)
        self.all.view(np.uint8)[: -(-self.rows // 8)] = np.packbits(np.ones(self.rows, bool), bitorder="little")

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of a sum that orders the rows as their inner products do.

        A negative component adds the complement of its dimension instead, which
        differs by the same amount in every row.
        """
        weights: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for bit in range(int(size.max(initial=0)).bit_length()):
            for negative in (False, True):
                chosen = self.slices[(size >> bit & 1).astype(bool) & ((query < 0) == negative)]
                if len(chosen):
                    for i in range(self.bits):
                        weights.setdefault(bit + i, []).append(~chosen[:, i] if negative else chosen[:, i])
        out, weight = [], 0
        while weights:
            parts = weights.pop(weight, [])
            stack = np.concatenate(parts) if parts else np.zeros((1, len(self.all)), np.uint64)
            while len(stack) > 1:
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third : 2 * third]
                c = stack[2 * third : 3 * third] if len(stack) > 2 else np.zeros_like(a)
                either = a ^ b
                weights.setdefault(weight + 1, []).append(a & b | either & c)
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            out.append(stack[0])
            weight += 1
        return np.array(out).reshape(-1, len(self.all))

    def top(self, query: np.ndarray, count: int, without: int | None = None) -> np.ndarray:
        """Positions of the ``count`` highest rows, in no order; ties to the first rows."""
        tied, sure = self.all.copy(), np.zeros_like(self.all)
        if without is not None:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        missing = min(count, int(np.bitwise_count(tied).sum()))
        for piece in self.scores(query)[::-1]:
            high = tied & piece
            found = int(np.bitwise_count(high).sum())
            if found > missing:
                tied = high
            else:
                sure |= high
                missing -= found
                tied &= ~piece
        return np.concatenate([_positions(sure), _positions(tied)[:missing]])


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_scores(rows: DataFrame, is_query: Column, count: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``count`` other
    rows with the highest inner product of ``floor(scale * x)``.

    Rows are (vec_id, embedding); see :func:`vectors.usable` for those left out.
    Queries meet every block of rows; each meeting returns ``count`` rows a query.
    Vectors must have one length, and scores must fit into 64 bits.
    """
    rows = vectors.usable(rows)
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, groups = total // BLOCK_ROWS + 1, asked // BLOCK_QUERIES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    base = rows.withColumn("block", block).withColumn("group", every(groups))
    queries = rows.where(is_query).withColumn("group", group).withColumn("block", every(blocks))

    def search(base: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if len(base) and len(queries):
            base = base.sort_by("vec_id")
            ids = base["vec_id"].to_numpy()
            values = np.floor(vectors.matrix(base["embedding"]).astype(np.float64) * scale).astype(np.int64)
            index = BitSlicedIndex(values)
            wanted = np.floor(vectors.matrix(queries["embedding"]).astype(np.float64) * scale).astype(np.int64)
            for query_id, query in zip(queries["vec_id"].to_numpy(), wanted, strict=True):
                # Rows that share the query's id are the query itself.
                own = np.flatnonzero(ids == query_id)
                at = index.top(query, count + max(0, len(own) - 1), int(own[0]) if len(own) else None)
                at = at[ids[at] != query_id]
                found.append(np.stack([np.full(len(at), query_id), ids[at], values[at] @ query], axis=1))
        table = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
        return pa.table({"query_id": table[:, 0], "vec_id": table[:, 1], "score": table[:, 2]})

    return vectors.best(vectors.meet(base, queries, ["block", "group"], search, _FOUND), count)
