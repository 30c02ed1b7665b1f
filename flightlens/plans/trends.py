"""Queries on changes and comparisons that need a fitted model of the flights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import trends
from flightlens.operators.dedupe import flights
from flightlens.sources.tables import read_flight_legs

# The forecast covers the thirty days from here on and knows nothing of them.
FORECAST_START = date(2028, 6, 1)


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


def ontime_rate_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin airport, the periods in which its on-time departure rate held steady."""
    return trends.ontime_rate_periods(_flights(spark, base_dir))


def route_delay_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which the mean arrival delay of a route changed lastingly."""
    return trends.route_delay_changes(_flights(spark, base_dir))


def airport_traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected daily departures plus arrivals of every airport in the coming month."""
    return trends.traffic_forecast(_flights(spark, base_dir), FORECAST_START)


def carrier_delay_like_for_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers by arrival delay, as flown and as if all served the same routes."""
    return trends.like_for_like_delays(_flights(spark, base_dir))
