"""Approximate answers from small summaries, and reproducible sampling.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* per-key counts: a count-min sketch kept as a DataFrame of
  ``(row, bucket, count)`` cells;
* sampling: a per-row hash compared with the keep fraction, so the same
  seed keeps the same rows whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``key``, as DOUBLE.

    One HyperLogLog sketch per key with ``2 ** lg_k`` slots: its error is under 1%
    at 14, and it counts exactly while it holds few values.  Zero when a key has no
    value.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(lg_k)))
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("estimate")))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probabilities: Sequence[float], accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    Each quantile is one of the group's values whose rank lies within
    ``count / accuracy`` of the requested rank.  Summaries merge across
    tasks, so a hot group costs one small summary per task.
    """
    known = df.where(F.col(value).isNotNull())
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    return (known.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("flights"), qs.alias("_q"))
            .select(*keys, "flights",
                    *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))]))


def count_min_sketch(df: DataFrame, key: str, epsilon: float = 0.001,
                     failure: float = 1e-6, seed: int = 17) -> tuple[DataFrame, int, int]:
    """A count-min sketch of the non-null values of ``key``.

    Returns ``(cells, depth, width)`` where ``cells`` holds one row per
    non-empty ``(row, bucket)`` with its ``count``.  Estimates never fall
    below the truth.  With ``width = 8 / epsilon`` a row's expected
    over-count is ``epsilon x total / 8``, so by Markov's inequality it
    exceeds ``epsilon x total`` with probability at most 1/8; ``depth``
    independent rows make that ``(1/8)^depth <= failure``.  The sketch has
    at most ``depth x width`` cells, whatever the input size.  It is filled from
    the count of each key, so that equal keys are added up before they are spread
    over the sketch's rows.
    """
    width = int(math.ceil(8 / epsilon))
    depth = max(1, int(math.ceil(math.log(1 / failure) / math.log(8))))
    cells = (df.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("_times"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"), key, "_times")
             .withColumn("bucket", _bucket(F.col(key), F.col("row"), width, seed))
             .groupBy("row", "bucket")
             .agg(F.sum("_times").alias("count")))
    return cells, depth, width


def _bucket(value: Column, row: Column, width: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), row, value), F.lit(width)).cast("int")


def sketch_estimates(keys: DataFrame, key: str, cells: DataFrame, depth: int, width: int,
                     seed: int = 17) -> DataFrame:
    """Estimated count of each key: the smallest of its cells.

    The sketch is broadcast: its size is bounded by ``depth x width`` cells
    by construction, independent of the data.
    """
    probes = (keys.select(key)
              .select(key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
              .withColumn("bucket", _bucket(F.col(key), F.col("row"), width, seed)))
    return (probes.join(F.broadcast(cells), ["row", "bucket"], "left")
            .groupBy(key)
            .agg(F.min(F.coalesce("count", F.lit(0))).alias("estimate")))


def uniform_from_hash(seed: int, *cols: str) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float | dict,
                      seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fraction`` is one probability for every stratum or a dict per stratum
    (unlisted strata are not sampled).  The decision hashes the row id with
    the seed, so reruns and repartitioning keep exactly the same rows.
    """
    u = uniform_from_hash(seed, id_col)
    if isinstance(fraction, dict):
        probability = F.lit(None).cast("double")
        for value, p in fraction.items():
            probability = F.when(F.col(stratum) == value, F.lit(float(p))).otherwise(probability)
    else:
        probability = F.lit(float(fraction))
    return df.where(F.col(stratum).isNotNull() & (u < probability))


def frequent_routes(flights: DataFrame, k: int = 50, tracked: int = 1 << 15) -> DataFrame:
    """The ``k`` busiest directed routes, from a summary that holds at most ``tracked`` routes.

    Each task keeps such a summary and the summaries are merged, so no count of all
    routes is ever made.  ``flights`` is exact with up to three quarters of ``tracked``
    different routes; beyond them it may be off by 3.5 / ``tracked`` of all flights.
    """
    known = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    route = F.to_json(F.struct("origin", "dest")).alias("route")
    top = known.select(route).agg(F.expr(f"approx_top_k(route, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.inline("top")).withColumn("item", F.from_json("item", "origin string, dest string"))
            .select("item.origin", "item.dest", F.col("count").alias("flights")))
