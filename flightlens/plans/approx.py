"""Approximate and sampled queries over flight_legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import approx
from flightlens.operators.dedupe import flights
from flightlens.operators.traffic import airport_movements
from flightlens.sources.tables import read_flight_legs

SAMPLE_SEED = 20270701


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


def approx_distinct_dests_per_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct destinations per origin (HyperLogLog++, 1% relative
    standard deviation).  Repeated loads change no distinct count, so every
    row of flight_legs is used without deduplication."""
    legs = read_flight_legs(spark, base_dir)
    est = approx.approx_distinct_per_key(legs, "origin", "dest")
    return est.select("origin", F.col("estimate").alias("est_dests"))


def approx_delay_quantiles_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed arrival delay per carrier."""
    q = approx.approx_quantiles(_flights(spark, base_dir), ["carrier"], "leg_delay",
                                [0.5, 0.9, 0.99], accuracy=1000)
    return q.select("carrier", "flights", F.col("q0").alias("p50"), F.col("q1").alias("p90"),
                    F.col("q2").alias("p99"))


def approx_route_median_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median arrival delay per directed route."""
    q = approx.approx_quantiles(_flights(spark, base_dir), ["origin", "dest"], "arr_delay",
                                [0.5], accuracy=1000)
    return q.select("origin", "dest", "flights", F.col("q0").alias("median_arr_delay"))


def approx_airport_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements per airport estimated from a count-min sketch: never below the
    truth, and above it by at most 0.1% of all movements (failure odds 1e-6
    per airport)."""
    ends = airport_movements(_flights(spark, base_dir)).select("airport")
    cells, depth, width = approx.count_min_sketch(ends, "airport", epsilon=0.001)
    airports = ends.distinct()
    est = approx.sketch_estimates(airports, "airport", cells, depth, width)
    return est.select("airport", F.col("estimate").cast("long").alias("est_movements"))


def flight_sample_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% sample of flights drawn independently within each carrier."""
    sample = approx.stratified_sample(_flights(spark, base_dir), "carrier", "leg_id", 0.01,
                                      seed=SAMPLE_SEED)
    return sample.select("leg_id", "carrier", "origin", "dest", "flight_date", "arr_delay")


def frequent_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty busiest routes, from a summary of fixed size."""
    return approx.frequent_routes(_flights(spark, base_dir))
