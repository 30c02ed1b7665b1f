"""Traffic queries over flight_legs: airport movements, rankings, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import traffic
from flightlens.operators.dedupe import flights
from flightlens.sources.tables import read_flight_legs

# Reference SQL shares this view of the flights: the latest load of each
# leg, with NaN delays read as NULL.
FLIGHTS_CTE = """
flights AS (
  SELECT leg_id, flight_date, carrier, flight_num, origin, dest, dep_time,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay,
         CASE WHEN isnan(leg_delay) THEN NULL ELSE leg_delay END AS leg_delay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
         cancelled, diverted, src_file, loaded_at
  FROM flight_legs
  QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY loaded_at DESC) = 1
)"""

# Movements per airport over a ``flights`` CTE.
MOVEMENTS_BODY = """
ends AS (
  SELECT origin AS airport, 1 AS departure, 0 AS arrival FROM flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT dest, 0, 1 FROM flights WHERE dest IS NOT NULL
),
movements AS (
  SELECT airport, CAST(sum(departure) AS BIGINT) AS departures,
         CAST(sum(arrival) AS BIGINT) AS arrivals, CAST(count(*) AS BIGINT) AS movements
  FROM ends GROUP BY airport
)"""

MOVEMENTS_CTE = FLIGHTS_CTE + "," + MOVEMENTS_BODY


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


AIRPORT_TRAFFIC_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT airport, departures, arrivals, movements FROM movements"""


def airport_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures plus arrivals for every airport, with no limit."""
    return traffic.airport_traffic(_flights(spark, base_dir))


TOP_AIRPORTS_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT airport, movements, CAST(rank AS INTEGER) AS rank FROM (
  SELECT airport, movements, row_number() OVER (ORDER BY movements DESC, airport) AS rank
  FROM movements) WHERE rank <= 1000"""


def top_airports(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The 1,000 busiest airports by movements, with distinct ranks."""
    return traffic.top_airports(_flights(spark, base_dir), n=n)


TOP_AIRPORTS_COLLAPSED_SQL = f"""WITH {MOVEMENTS_CTE},
kept AS (SELECT max(airport) AS airport, movements FROM movements GROUP BY movements)
SELECT airport, movements, CAST(rank AS INTEGER) AS rank FROM (
  SELECT airport, movements, row_number() OVER (ORDER BY movements DESC, airport) AS rank
  FROM kept) WHERE rank <= 1000"""


def top_airports_collapsed(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """Busiest airports with one airport per distinct movement count."""
    return traffic.top_airports(_flights(spark, base_dir), n=n, ties="collapse")


TRAFFIC_RANK_SPLIT_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT airport, movements, rank, rank <= floor(n * 0.2) AS in_top FROM (
  SELECT airport, movements,
         CAST(row_number() OVER (ORDER BY movements DESC, airport) AS BIGINT) AS rank,
         count(*) OVER () AS n
  FROM movements)"""


def traffic_rank_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airport's traffic rank and whether it is in the top fifth."""
    return traffic.traffic_rank_split(_flights(spark, base_dir))


def concentration_ctes(source: str) -> str:
    """CTEs ``ranked`` and ``concentration`` over a ``(airport, movements)`` source."""
    return f"""
ranked AS (
  SELECT movements, row_number() OVER (ORDER BY movements DESC, airport) AS rank,
         count(*) OVER () AS n
  FROM {source}),
summary AS (
  SELECT CAST(max(n) AS BIGINT) AS airports,
         CAST(sum(movements) AS BIGINT) AS total_movements,
         CAST(coalesce(sum(CASE WHEN rank <= floor(n * 0.2) THEN movements END), 0) AS BIGINT)
           AS top_movements
  FROM ranked HAVING count(*) > 0),
concentration AS (
  SELECT airports, total_movements, top_movements,
         total_movements - top_movements AS rest_movements,
         CAST(top_movements AS DOUBLE) / total_movements AS top_share,
         CAST(total_movements - top_movements AS DOUBLE) / total_movements AS rest_share
  FROM summary)"""


TRAFFIC_CONCENTRATION_SQL = (f"WITH {MOVEMENTS_CTE}," + concentration_ctes("movements")
                             + "\nSELECT * FROM concentration")


def traffic_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all movements carried by the top fifth of airports and the rest."""
    return traffic.traffic_concentration(_flights(spark, base_dir))


TRAFFIC_CONCENTRATION_COLLAPSED_SQL = (
    f"WITH {MOVEMENTS_CTE},\nkept AS (SELECT max(airport) AS airport, movements "
    "FROM movements GROUP BY movements)," + concentration_ctes("kept")
    + "\nSELECT * FROM concentration")


def traffic_concentration_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic concentration over one airport per distinct movement count."""
    return traffic.traffic_concentration(_flights(spark, base_dir), ties="collapse")


CONCENTRATION_REPORT_SQL = (f"WITH {MOVEMENTS_CTE}," + concentration_ctes("movements") + """
SELECT r.label, r.value FROM concentration c,
LATERAL (VALUES ('airports', CAST(c.airports AS DOUBLE)),
                ('total_movements', CAST(c.total_movements AS DOUBLE)),
                ('top_movements', CAST(c.top_movements AS DOUBLE)),
                ('rest_movements', CAST(c.rest_movements AS DOUBLE)),
                ('top_share', c.top_share),
                ('rest_share', c.rest_share)) AS r(label, value)""")


def concentration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic concentration as six labelled rows, the text report's form."""
    return traffic.concentration_report(traffic.traffic_concentration(_flights(spark, base_dir)))


DAILY_AIRPORT_TRAFFIC_SQL = f"""WITH {FLIGHTS_CTE}
SELECT airport, flight_date, count(*) AS movements FROM (
  SELECT origin AS airport, flight_date FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL
  UNION ALL
  SELECT dest, flight_date FROM flights WHERE dest IS NOT NULL AND flight_date IS NOT NULL)
GROUP BY airport, flight_date"""


def daily_airport_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures plus arrivals per airport per flight date."""
    return traffic.daily_airport_traffic(_flights(spark, base_dir))


ROUTE_TRAFFIC_SQL = f"""WITH {FLIGHTS_CTE}
SELECT origin, dest, count(*) AS flights, count(DISTINCT carrier) AS carriers,
       count(*) FILTER (WHERE cancelled) AS cancelled
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest"""


def route_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights, carriers and cancellations per directed route."""
    return traffic.route_traffic(_flights(spark, base_dir))


UNDIRECTED_ROUTE_TRAFFIC_SQL = f"""WITH {FLIGHTS_CTE}
SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
       count(*) FILTER (WHERE origin <= dest) AS a_to_b,
       count(*) FILTER (WHERE origin > dest) AS b_to_a,
       count(*) AS flights
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2"""


def undirected_route_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per airport pair counting both directions together."""
    return traffic.undirected_route_traffic(_flights(spark, base_dir))
