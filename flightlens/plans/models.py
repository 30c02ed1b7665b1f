"""Model queries over flight_legs: on-time classifier, delay regressor and
airport clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import models
from flightlens.operators.dedupe import flights
from flightlens.sources.tables import read_flight_legs

# Flights on or after this date are held out for scoring.
HOLDOUT_START = "2028-05-01"


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


def ontime_departure_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of a zero-delay departure for every held-out flight."""
    return models.ontime_departure_classifier(_flights(spark, base_dir), HOLDOUT_START)


def arrival_delay_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted signed arrival delay for every held-out flight."""
    return models.arrival_delay_regressor(_flights(spark, base_dir), HOLDOUT_START)


def airport_delay_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports clustered by on-time share, mean delays and departures by time of day."""
    return models.airport_delay_clusters(_flights(spark, base_dir))
