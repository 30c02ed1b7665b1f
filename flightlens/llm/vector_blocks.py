"""Search many vectors for the best partners of many queries, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

ROWS = 1 << 16  # vectors, or queries, that one task holds


def usable_vectors(vectors: DataFrame, component: Callable[[Column], Column]) -> DataFrame:
    """``vec_id`` and ``vector``, each component of ``embedding`` turned into what ``component`` makes of it.

    Rows without ``vec_id``, null vectors and those with a null or non-finite component
    are left out.  Of rows that share a ``vec_id``, the one with the greatest vector stays.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    return (vectors.where("vec_id is not null").where(finite)
            .select(F.col("vec_id").cast("long"), F.transform("embedding", component).alias("vector"))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def best_in_blocks(queries: DataFrame, vectors: DataFrame, search: Callable, sizes: tuple[int, int], count: int, score: str,
                   rows: int = ROWS) -> DataFrame:
    """The ``count`` best results of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``sizes`` tells how many queries and vectors there are.  Both are dealt into blocks
    of about ``rows``, and each block of queries meets each block of vectors in a task of
    its own.  There, ``search(queries, vectors)`` yields a query's id with the ids and
    scores of its ``count`` best partners, so that few rows leave the task.  Higher
    scores come first, ties by smaller ``vec_id``.
    """
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-sizes[1] // rows))
    groups = max(1, -(-sizes[0] // rows))

    def blocks(table: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        return table.select(F.expr(f"pmod(xxhash64(vec_id), {number})").cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), *table.columns)

    def meet(asked: pa.Table, members: pa.Table) -> pa.Table:
        found = list(search(asked, members)) if len(asked) and len(members) else []
        columns = [np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]),
                   *(np.concatenate(column) for column in ([ids for _, ids, _ in found], [s for _, _, s in found]) if found)]
        kinds = [pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns if found else [[]] * 3, kinds)], ["query_id", "vec_id", "score"])

    met = (blocks(queries, "query_block", groups, "block", parts).groupBy("query_block", "block")
           .cogroup(blocks(vectors, "block", parts, "query_block", groups).groupBy("query_block", "block"))
           .applyInArrow(meet, f"query_id long, vec_id long, score {score}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
