"""Exact search for the vectors with the largest inner product, without scoring all of them.

Each dimension has a list of the vectors, sorted by that component.  A query reads all
lists from their better end at once and scores every vector that it meets.  What it has
not met yet is no better than the components read last, so it can stop as soon as those
could not beat the last of its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.vector_blocks import ROWS, best_in_blocks, matrix, usable_vectors

START = 8  # places of each list read at first; twice as many follow each time


class SortedLists:
    """Some vectors, with one list of them for each dimension in falling order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(-vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(vectors, self.lists, axis=0)

    def search(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best vectors but the query's own, ties by smaller id."""
        up = query >= 0  # where the query is negative, small components are the better ones
        met = np.zeros(len(self.ids), bool)
        best, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while depth < len(self.ids):
            until = min(len(self.ids), max(START, 2 * depth))
            before = met.copy()
            met[self.lists[depth:until, up]] = True
            met[self.lists[len(met) - until:len(met) - depth, ~up]] = True
            new = np.flatnonzero(met & ~before)
            new = new[self.ids[new] != query_id]
            best, scores = np.concatenate([best, new]), np.concatenate([scores, self.vectors[new] @ query])
            if len(best) > count:
                near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
                near = near[np.lexsort((self.ids[best[near]], -scores[near]))][:count]
                best, scores = best[near], scores[near]
            depth = until
            bound = np.where(up, self.values[depth - 1], self.values[-depth]) @ query
            if len(best) == count and bound < scores.min():
                break
        return self.ids[best], scores


def largest_products(vectors: DataFrame, is_query: str, count: int = 5, scale: int = 256, rows: int = ROWS) -> DataFrame:
    """The ``count`` rows with the largest inner product for each row where ``is_query`` holds.

    Reads ``vec_id`` and ``embedding`` (arrays of one length); components are
    multiplied by ``scale`` and rounded down, so scores are whole numbers and exact.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by smaller
    ``vec_id``; a row is no result of its own.  Vectors that are null or hold a null or
    non-finite component, and rows without ``vec_id``, take no part.  Of rows that share
    a ``vec_id``, only the one with the greatest vector does.  Fewer vectors than
    ``count`` give fewer results, and an empty table none.
    """
    usable = usable_vectors(vectors, lambda x: F.floor(x.cast("double") * scale))
    sizes = usable.agg(F.count_if(F.expr(is_query)), F.count("*")).first()

    def search(asked: pa.Table, members: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        lists = SortedLists(members["vec_id"].to_numpy(), matrix(members["vector"]))
        for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"])):
            yield query_id, *lists.search(query_id, query, count)

    return best_in_blocks(usable.where(is_query), usable, search, sizes, count, "long", rows)
