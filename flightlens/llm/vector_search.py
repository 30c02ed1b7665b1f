"""Approximate nearest neighbours by inner product with a forest of random projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlens.llm.vector_blocks import best_in_blocks, matrix, usable_vectors

# Vectors without clusters need a share of the leaves, not a number of them, for the same recall.
TREES = 64
LEAF = 128
SHARE = 0.01
FEWEST = 8  # leaves that a query looks into besides its share, for tables with few leaves
SAMPLE = 20_000


@dataclass
class Forest:
    """Split planes of all trees, with nodes and leaves numbered throughout; a child below zero is leaf ``-1 - child``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaves: int

    def margins(self, points: np.ndarray) -> np.ndarray:
        """How far each point lies beyond each plane."""
        return points.astype(np.float32) @ self.planes.T - self.offsets


def grow(points: np.ndarray, trees: int, leaf: int, seed: int) -> Forest:
    """Split ``points`` between two random ones of them until ``leaf`` or fewer are left, once for each tree."""
    planes, offsets, children, roots, leaves = [], [], [], [], 0
    points = points.astype(np.float32)
    for tree in range(trees):
        random = np.random.default_rng([seed, tree])
        waiting = [(np.arange(len(points)), None, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = None
            if len(rows) > leaf:
                a, b = points[random.choice(rows, 2, replace=False)]
                plane = (a - b) / max(np.linalg.norm(a - b), 1e-30)
                along = points[rows] @ plane
                offset = np.median(along)
                right = along > offset
                if right.any():
                    node = len(planes)
                    planes.append(plane)
                    offsets.append(offset)
                    children.append([0, 0])
                    waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
            if node is None:
                leaves += 1
                node = -leaves
            if parent is None:
                roots.append(node)
            else:
                children[parent][side] = node
    return Forest(np.array(planes, np.float32).reshape(-1, points.shape[1]), np.array(offsets, np.float32),
                  np.array(children, np.int64).reshape(-1, 2), roots, leaves)


def leaves_of(forest: Forest, points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into, with one row for each tree."""
    found = np.empty((len(forest.roots), len(points)), np.int64)
    ends = [root for root in forest.roots if root >= 0][1:] + [len(forest.planes)]
    for tree, root in enumerate(forest.roots):
        node = np.full(len(points), root)
        if root >= 0:
            end = ends[sum(r >= 0 for r in forest.roots[:tree])]
            right = points.astype(np.float32) @ forest.planes[root:end].T > forest.offsets[root:end]
            while (inner := np.flatnonzero(node >= 0)).size:
                node[inner] = forest.children[node[inner], right[inner, node[inner] - root].astype(int)]
        found[tree] = -1 - node
    return found


def nearest_leaves(forest: Forest, margins: list[float], count: int) -> list[int]:
    """The ``count`` most promising leaves of all trees, from one queue ordered by distance to the splits."""
    queue = [(0.0, root) for root in forest.roots]
    children, found = forest.children, []
    while queue and len(found) < count:
        off, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(off, abs(margin)), int(children[node, 1 - near])))
            node = int(children[node, near])
        found.append(-1 - node)
    return found


class Leaves:
    """Some vectors, listed by the leaf that they fall into, for all trees of a forest."""

    def __init__(self, forest: Forest, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        leaf = leaves_of(forest, lifted(vectors, longest)).ravel()
        self.members = (np.argsort(leaf, kind="stable") % len(ids)).astype(np.int32)
        self.cuts = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=forest.leaves))])

    def search(self, query_id: int, query: np.ndarray, leaves: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best vectors in some leaves, but the query's own."""
        met = np.zeros(len(self.ids), bool)
        for start, end in zip(self.cuts[leaves].tolist(), self.cuts[leaves + 1].tolist()):
            met[self.members[start:end]] = True
        near = np.flatnonzero(met & (self.ids != query_id))
        if len(near) > count:
            # The product picks the rows; row sums then give equal vectors equal scores in any task.
            rough = self.vectors[near] @ query
            near = near[rough >= np.partition(rough, -count)[-count] - 1e-9 * np.abs(rough).max()]
        scores = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((self.ids[near], -scores))[:count]
        return self.ids[near[best]], scores[best]


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Scale vectors to length 1 at most and add the component that makes it exactly 1.

    Among such points, the largest inner product with a query is the smallest angle.
    """
    points = points / longest
    return np.hstack([points, np.sqrt(np.maximum(0, 1 - (points ** 2).sum(axis=1, keepdims=True)))])


def nearest_vectors(vectors: DataFrame, is_query: str, neighbours: int = 20, trees: int = TREES, leaf: int = LEAF,
                    share: float = SHARE, sample: int = SAMPLE, seed: int = 7) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for each row where ``is_query`` holds.

    Reads ``vec_id`` and ``embedding`` (arrays of one length).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties by smaller ``vec_id``; a row is no
    neighbour of itself.  Split planes are fitted on at most ``sample`` vectors, but
    every vector is in every tree.  A query looks into ``share`` of all leaves and a few
    more, the most promising first, and scores each vector there once.  Vectors that are null, zero, or
    hold a null or non-finite component take no part.  Of rows that share a ``vec_id``,
    only the one with the greatest vector does.  Returns no rows if there is nothing to
    compare.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, lambda x: x.cast("double")).where("exists(vector, x -> x <> 0)")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    *sizes, longest = usable.agg(F.count_if(F.expr(is_query)), F.count("*"), F.max(norm)).first()
    if not sizes[1]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    rows = usable.orderBy(F.xxhash64("vec_id")).limit(sample).select("vector").toPandas()["vector"]
    points = lifted(np.stack(rows.to_numpy()), longest)
    forest = grow(points, trees, leaf, seed)
    visited = min(forest.leaves, FEWEST + int(share * forest.leaves))
    # Trees follow the size of the sample, not that of the table.
    shared = spark.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"])
            points = np.hstack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros((len(points), 1))])
            leaves = [nearest_leaves(shared.value, margins.tolist(), visited)
                      for start in range(0, len(points), 256) for margins in shared.value.margins(points[start:start + 256])]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(leaves, pa.list_(pa.int32()))],
                                             ["vec_id", "vector", "leaves"])

    def search(asked: pa.Table, members: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        index = Leaves(shared.value, members["vec_id"].to_numpy(), matrix(members["vector"]), longest)
        for query_id, query, leaves in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"]), matrix(asked["leaves"])):
            yield query_id, *index.search(query_id, query, leaves, neighbours)

    queries = usable.where(is_query).mapInArrow(route, "vec_id long, vector array<double>, leaves array<int>")
    return best_in_blocks(queries, usable, search, sizes, neighbours, "double")
