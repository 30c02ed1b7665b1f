"""Held-out quality of the learned models on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from flightlens.operators import models
from flightlens.operators.dedupe import flights
from flightlens.sources.tables import read_flight_legs

SPLIT = "2028-05-01"


@pytest.fixture(scope="module")
def legs(spark, data_root):
    return flights(read_flight_legs(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_classifier_beats_constant_rate(legs):
    scored = models.ontime_departure_classifier(legs, SPLIT)
    truth = legs.select("leg_id", (F.col("dep_delay") == 0).cast("double").alias("y"))
    joined = scored.join(truth, "leg_id")
    rate = (legs.where(F.col("dep_delay").isNotNull() & (F.col("flight_date") < SPLIT))
            .agg(F.avg((F.col("dep_delay") == 0).cast("double"))).first()[0])
    p = F.least(F.greatest(F.col("p_ontime"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = joined.agg(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)))).first()[0]
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    held_out = legs.where(F.col("dep_delay").isNotNull() & (F.col("flight_date") >= SPLIT))
    assert scored.count() == held_out.count()
    assert joined.where((F.col("p_ontime") < 0) | (F.col("p_ontime") > 1)).count() == 0
    assert loss < base


def test_regressor_beats_training_median(legs):
    scored = models.arrival_delay_regressor(legs, SPLIT)
    joined = scored.join(legs.select("leg_id", "leg_delay"), "leg_id")
    median = (legs.where(F.col("leg_delay").isNotNull() & (F.col("flight_date") < SPLIT))
              .agg(F.percentile("leg_delay", 0.5)).first()[0])
    mae = joined.agg(F.avg(F.abs(F.col("predicted_delay") - F.col("leg_delay")))).first()[0]
    base = joined.agg(F.avg(F.abs(F.lit(median) - F.col("leg_delay")))).first()[0]
    assert mae < base


def test_clusters_cover_every_airport_once(legs):
    clusters = models.airport_delay_clusters(legs, k=4)
    airports = (legs.select(F.explode(F.array("origin", "dest")).alias("airport"))
                .where(F.col("airport").isNotNull()).distinct().count())
    assert clusters.count() == airports
    assert clusters.select("airport").distinct().count() == airports
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") > 3)).count() == 0


def test_profile_counts_midnight_as_hour_zero_and_keeps_unknowns_open(spark):
    rows = [("AAA", "BBB", "2400", 0.0, 3.0), ("AAA", "BBB", "0615", 4.0, None)]
    flown = spark.createDataFrame(
        rows, "origin string, dest string, dep_time string, dep_delay double, arr_delay double")
    found = {r.airport: r for r in models.airport_delay_profile(flown).collect()}
    start, end = found["AAA"], found["BBB"]
    assert (start.share_00h, start.share_06h, start.ontime_share, start.mean_arr_delay) == (0.5, 0.5, 0.5, 3.0)
    assert (end.departures, end.arrivals, end.ontime_share, end.share_00h) == (0, 2, None, None)
