"""The search by sorted lists, against scores of all pairs."""

import math
import random

from flightlens.llm.exact_search import largest_products

KIND = "vec_id long, embedding array<float>, rank string"


def expected(rows, asked, count=5):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _ in sorted(rows, key=lambda r: r[1])}
    for query in filter(asked, vectors):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        for rank, (score, i) in enumerate(sorted(scores)[:count], 1):
            yield query, rank, i, -score


def result(spark, table, **options):
    return sorted(map(tuple, largest_products(spark.createDataFrame(table, KIND), "vec_id % 10 = 0", **options).collect()))


def test_results_equal_those_of_all_pairs(spark):
    random.seed(5)
    rows = [(i, [random.randrange(-8, 9) / 8 for _ in range(6)], "x") for i in range(300)]
    rows += [(i, rows[7][1], "a vector that many share") for i in range(300, 400)]
    rows += [(400, [0.0] * 6, "zero"), (410, [-0.001] * 6, "below zero"), rows[3], (20, [1.0] * 6, "an id used twice")]
    want = sorted(expected(rows, lambda i: i % 10 == 0))
    odd = [(500, None, None), (510, [math.nan] * 6, None), (520, [math.inf] * 6, None), (530, [None] * 6, None), (None, [1.0] * 6, None)]
    assert result(spark, rows + odd) == want
    assert result(spark, rows + odd, rows=64) == want  # many blocks of queries and vectors


def test_few_vectors(spark):
    assert result(spark, []) == []
    assert result(spark, [(10, [1.0], "alone")]) == []
    assert result(spark, [(10, [1.0], "x"), (11, [0.5], "x")]) == [(10, 1, 11, 256 * 128)]
