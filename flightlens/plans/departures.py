"""Queries on single departures: what went before them, and when most of them leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import departures
from flightlens.operators.dedupe import flights
from flightlens.plans.traffic import FLIGHTS_CTE
from flightlens.sources.tables import read_flight_legs

PREVIOUS_DEPARTURE_DELAY_SQL = f"""WITH {FLIGHTS_CTE},
timed AS (
  SELECT *, datediff('day', DATE '1970-01-01', flight_date) * 10000 + CAST(dep_time AS INTEGER) AS moment FROM flights
  WHERE carrier IS NOT NULL AND origin IS NOT NULL AND flight_date IS NOT NULL
    AND regexp_full_match(dep_time, '[0-9]{{4}}') AND left(dep_time, 2) <= '24'),
known AS (
  SELECT carrier, origin, moment, flight_date, dep_time, max(dep_delay) AS dep_delay
  FROM timed WHERE dep_delay IS NOT NULL GROUP BY ALL)
SELECT t.leg_id, t.dep_delay, k.flight_date AS prev_date, k.dep_time AS prev_time, k.dep_delay AS prev_delay
FROM timed t ASOF LEFT JOIN known k
  ON t.carrier = k.carrier AND t.origin = k.origin AND t.moment > k.moment"""


def previous_departure_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every flight, the delay of its carrier's last earlier departure from the same airport."""
    return departures.previous_departures(flights(read_flight_legs(spark, base_dir)))


BUSIEST_DEPARTURE_HOUR_SQL = f"""WITH {FLIGHTS_CTE},
timed AS (
  SELECT origin AS airport, flight_date, dep_time,
         60 * CAST(left(dep_time, 2) AS INTEGER) + CAST(right(dep_time, 2) AS INTEGER) AS minute
  FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL
    AND regexp_full_match(dep_time, '[0-9]{{2}}[0-5][0-9]') AND left(dep_time, 2) <= '24'),
hours AS (
  SELECT *, count(*) OVER (PARTITION BY airport, flight_date ORDER BY minute
                           RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS departures FROM timed)
SELECT airport, flight_date, dep_time AS start_time, departures FROM hours
QUALIFY row_number() OVER (PARTITION BY airport, flight_date ORDER BY departures DESC, minute) = 1"""


def busiest_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport and day, the 60 minutes with the most scheduled departures."""
    return departures.busiest_hours(flights(read_flight_legs(spark, base_dir)))
