import math

from pyspark.sql import functions as F

from flightlens.operators import approx


def test_count_min_sketch_never_under_and_bounded(spark):
    # Skewed made-up keys: one key holds a third of the rows.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HUB")).otherwise(
            F.concat(F.lit("K"), (F.col("id") % 997).cast("string"))).alias("airport"))
    cells, depth, width = approx.count_min_sketch(df, "airport", epsilon=0.001)
    assert cells.count() <= depth * width
    keys = df.distinct()
    est = {r.airport: r.estimate for r in approx.sketch_estimates(keys, "airport", cells,
                                                                  depth, width).collect()}
    truth = {r.airport: r["count"] for r in df.groupBy("airport").count().collect()}
    for key, n in truth.items():
        assert n <= est[key] <= n + 0.001 * 30000


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(50000).select((F.col("id") % 7).alias("origin"),
                                   (F.col("id") % 4000).cast("string").alias("dest"))
    rows = approx.approx_distinct_per_key(df, "origin", "dest").collect()
    truth = {r.origin: r.n for r in df.groupBy("origin")
             .agg(F.countDistinct("dest").alias("n")).collect()}
    for r in rows:
        assert abs(r.estimate - truth[r.origin]) <= 0.05 * truth[r.origin]


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(-50, 950)]
    df = spark.createDataFrame([("AA", v) for v in values], "carrier string, leg_delay double")
    row = approx.approx_quantiles(df, ["carrier"], "leg_delay", [0.5, 0.9, 0.99]).first()
    n = len(values)
    for q, got in zip([0.5, 0.9, 0.99], [row.q0, row.q1, row.q2]):
        at_most = sum(v <= got for v in values)
        at_least = sum(v >= got for v in values)
        assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n


def test_sample_is_reproducible_and_near_fraction(spark):
    df = spark.range(200000).select(F.col("id").alias("leg_id"),
                                    (F.col("id") % 3).cast("string").alias("carrier"))
    a = approx.stratified_sample(df, "carrier", "leg_id", 0.01, seed=5)
    b = approx.stratified_sample(df.repartition(7), "carrier", "leg_id", 0.01, seed=5)
    assert sorted(r.leg_id for r in a.collect()) == sorted(r.leg_id for r in b.collect())
    for r in a.groupBy("carrier").count().collect():
        n = 200000 / 3
        assert abs(r["count"] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_distinct_estimate_exact_for_small_groups(spark):
    # Many small made-up groups: a single hash collision would be over 5% here.
    df = spark.range(20000).select((F.col("id") % 500).alias("origin"),
                                   ((F.col("id") * 7919) % 23).cast("string").alias("dest"))
    truth = {r.origin: r.n for r in df.groupBy("origin")
             .agg(F.countDistinct("dest").alias("n")).collect()}
    got = {r.origin: r.estimate for r in approx.approx_distinct_per_key(df, "origin", "dest")
           .collect()}
    assert got == {k: float(v) for k, v in truth.items()}


def test_distinct_estimate_is_zero_without_values(spark):
    df = spark.createDataFrame([("AAA", None), ("BBB", "X")], "origin string, dest string")
    got = {r.origin: r.estimate for r in approx.approx_distinct_per_key(df, "origin", "dest")
           .collect()}
    assert got == {"AAA": 0.0, "BBB": 1.0}
