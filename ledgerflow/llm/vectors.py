"""Rows of vectors dealt to tasks together with the queries they must meet."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", zero: bool = True) -> DataFrame:
    """(vec_id, embedding) rows that take part in a search.

    Left out are null and empty vectors, those with null, NaN or infinite
    components and, unless ``zero`` is true, those of zeros only.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    keep = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad)
    return rows.where(keep if zero else keep & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; rows of different lengths are an error."""
    rows = column.combine_chunks()
    if isinstance(rows, pa.ChunkedArray):
        rows = pa.concat_arrays(rows.chunks)
    if len(pc.list_value_length(rows).unique()) > 1:
        raise ValueError("all vectors must have the same length")
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0), np.float32)


def meet(rows: DataFrame, queries: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search(rows, queries)`` for each value of ``keys``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right)

    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, schema)


def best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of each query, ties to the smaller vec_id,
    from the lists that single tasks found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
