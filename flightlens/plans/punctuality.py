"""Punctuality queries over flight_legs: on-time counts, rankings, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import punctuality
from flightlens.operators.dedupe import flights
from flightlens.plans.traffic import FLIGHTS_CTE, MOVEMENTS_CTE
from flightlens.sources.tables import read_flight_legs


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


_CARRIER_COUNTS_CTE = FLIGHTS_CTE + """,
counts AS (
  SELECT carrier, count(*) AS ontime_flights FROM flights
  WHERE carrier IS NOT NULL AND dep_delay = 0 AND arr_delay = 0 GROUP BY carrier)"""

_ORIGIN_CARRIER_CTE = FLIGHTS_CTE + """,
counts AS (
  SELECT origin, carrier, count(*) AS ontime_flights FROM flights
  WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay = 0 GROUP BY origin, carrier)"""

_ORIGIN_DEST_CTE = FLIGHTS_CTE + """,
counts AS (
  SELECT origin, dest, count(*) AS ontime_flights FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay = 0 GROUP BY origin, dest)"""

_ROUTE_MEANS_CTE = FLIGHTS_CTE + """,
means AS (
  SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
  GROUP BY origin, dest, carrier)"""


ONTIME_COUNTS_BY_CARRIER_SQL = f"WITH {_CARRIER_COUNTS_CTE}\nSELECT * FROM counts"


def ontime_counts_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully on-time flights (zero departure and arrival delay) per carrier."""
    return punctuality.ontime_counts_by_carrier(_flights(spark, base_dir))


ONTIME_COUNTS_BY_ORIGIN_CARRIER_SQL = f"WITH {_ORIGIN_CARRIER_CTE}\nSELECT * FROM counts"


def ontime_counts_by_origin_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-delay departures per origin and carrier."""
    return punctuality.ontime_counts_by_origin_carrier(_flights(spark, base_dir))


ONTIME_COUNTS_BY_ORIGIN_DEST_SQL = f"WITH {_ORIGIN_DEST_CTE}\nSELECT * FROM counts"


def ontime_counts_by_origin_dest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-delay departures per directed origin and destination."""
    return punctuality.ontime_counts_by_origin_dest(_flights(spark, base_dir))


TOP_ONTIME_CARRIERS_SQL = f"""WITH {_CARRIER_COUNTS_CTE}
SELECT carrier, ontime_flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY ontime_flights DESC, carrier) AS rank FROM counts)
WHERE rank <= 10"""


def top_ontime_carriers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten carriers with the most fully on-time flights."""
    return punctuality.top_ontime_carriers(_flights(spark, base_dir), n=n)


TOP_ONTIME_CARRIERS_COLLAPSED_SQL = f"""WITH {_CARRIER_COUNTS_CTE},
kept AS (SELECT max(carrier) AS carrier, ontime_flights FROM counts GROUP BY ontime_flights)
SELECT carrier, ontime_flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY ontime_flights DESC, carrier) AS rank FROM kept)
WHERE rank <= 10"""


def top_ontime_carriers_collapsed(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ten distinct on-time counts, one carrier (the greatest code) per count."""
    return punctuality.top_ontime_carriers(_flights(spark, base_dir), n=n, ties="collapse")


def _per_origin_sql(cte: str, item: str, collapsed: bool) -> str:
    source = "counts"
    extra = ""
    if collapsed:
        extra = (f",\nkept AS (SELECT origin, max({item}) AS {item}, ontime_flights FROM counts "
                 "GROUP BY origin, ontime_flights)")
        source = "kept"
    return f"""WITH {cte}{extra}
SELECT origin, {item}, ontime_flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY ontime_flights DESC, {item}) AS rank
  FROM {source})
WHERE rank <= 10"""


TOP_CARRIERS_BY_ORIGIN_SQL = _per_origin_sql(_ORIGIN_CARRIER_CTE, "carrier", False)


def top_carriers_by_origin(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per origin, the ten carriers with the most zero-delay departures."""
    return punctuality.top_carriers_by_origin(_flights(spark, base_dir), n=n)


TOP_CARRIERS_BY_ORIGIN_COLLAPSED_SQL = _per_origin_sql(_ORIGIN_CARRIER_CTE, "carrier", True)


def top_carriers_by_origin_collapsed(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per origin, top ten distinct on-time counts, one carrier per count."""
    return punctuality.top_carriers_by_origin(_flights(spark, base_dir), n=n, ties="collapse")


TOP_DESTINATIONS_BY_ORIGIN_SQL = _per_origin_sql(_ORIGIN_DEST_CTE, "dest", False)


def top_destinations_by_origin(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per origin, the ten destinations with the most zero-delay departures."""
    return punctuality.top_destinations_by_origin(_flights(spark, base_dir), n=n)


TOP_DESTINATIONS_BY_ORIGIN_COLLAPSED_SQL = _per_origin_sql(_ORIGIN_DEST_CTE, "dest", True)


def top_destinations_by_origin_collapsed(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per origin, top ten distinct on-time counts, one destination per count."""
    return punctuality.top_destinations_by_origin(_flights(spark, base_dir), n=n,
                                                  ties="collapse")


MEAN_ARRIVAL_DELAY_SQL = f"WITH {_ROUTE_MEANS_CTE}\nSELECT * FROM means"


def mean_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and mean arrival delay per directed route and carrier."""
    return punctuality.mean_arrival_delay(_flights(spark, base_dir))


def _route_rank_sql(direction: str) -> str:
    return f"""WITH {_ROUTE_MEANS_CTE}
SELECT origin, dest, carrier, mean_arr_delay, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, dest
                               ORDER BY mean_arr_delay {direction}, carrier) AS rank
  FROM means)
WHERE rank <= 10"""


ROUTE_CARRIER_DELAYS_SQL = _route_rank_sql("DESC")


def route_carrier_delays(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per route, the ten carriers with the highest mean arrival delay."""
    return punctuality.route_carrier_delays(_flights(spark, base_dir), n=n, keep="highest")


ROUTE_CARRIER_DELAYS_LOWEST_SQL = _route_rank_sql("ASC")


def route_carrier_delays_lowest(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per route, the ten most punctual carriers by mean arrival delay."""
    return punctuality.route_carrier_delays(_flights(spark, base_dir), n=n, keep="lowest")


CARRIER_ONTIME_RATE_SQL = f"""WITH {FLIGHTS_CTE}
SELECT carrier, count(*) AS rated_flights,
       count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS ontime_flights,
       CAST(count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS DOUBLE) / count(*)
         AS ontime_rate
FROM flights
WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier"""


def carrier_ontime_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier, the share of rated flights that were fully on time."""
    return punctuality.carrier_ontime_rate(_flights(spark, base_dir))


ROUTE_ONTIME_RATE_SQL = f"""WITH {FLIGHTS_CTE}
SELECT origin, dest, count(*) AS rated_flights,
       count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS ontime_flights,
       CAST(count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS DOUBLE) / count(*)
         AS ontime_rate
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest"""


def route_ontime_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed route, the share of rated flights that were fully on time."""
    return punctuality.route_ontime_rate(_flights(spark, base_dir))


MONTHLY_CARRIER_ONTIME_SQL = f"""WITH {FLIGHTS_CTE}
SELECT carrier, CAST(date_trunc('month', flight_date) AS DATE) AS month,
       count(*) AS rated_flights,
       count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS ontime_flights,
       CAST(count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS DOUBLE) / count(*)
         AS ontime_rate
FROM flights
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
  AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY 1, 2"""


def monthly_carrier_ontime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated flights, on-time flights and on-time rate per carrier and month."""
    return punctuality.monthly_carrier_ontime(_flights(spark, base_dir))


DELAY_BY_DEPARTURE_HOUR_SQL = f"""WITH {FLIGHTS_CTE}
SELECT hour, count(*) AS flights, avg(dep_delay) AS mean_dep_delay,
       avg(leg_delay) AS mean_leg_delay
FROM (SELECT *, CAST(substr(dep_time, 1, 2) AS INTEGER) AS hour FROM flights
      WHERE regexp_full_match(dep_time, '[0-9]{{4}}'))
WHERE hour <= 24
GROUP BY hour"""


def delay_by_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure and signed arrival delay by scheduled departure hour."""
    return punctuality.delay_by_departure_hour(_flights(spark, base_dir))


CARRIER_SHARE_BY_ORIGIN_SQL = f"""WITH {FLIGHTS_CTE},
per AS (SELECT origin, carrier, count(*) AS departures FROM flights
        WHERE origin IS NOT NULL AND carrier IS NOT NULL GROUP BY origin, carrier)
SELECT origin, carrier, departures,
       CAST(departures AS DOUBLE) / sum(departures) OVER (PARTITION BY origin) AS share
FROM per"""


def carrier_share_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin airport."""
    return punctuality.carrier_share_by_origin(_flights(spark, base_dir))


CARRIER_SCORECARD_SQL = f"""WITH {FLIGHTS_CTE}
SELECT carrier, count(*) AS flights,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL
                           THEN origin || chr(0) || dest END) AS routes,
       count(*) FILTER (WHERE cancelled) AS cancelled,
       avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (WHERE dep_delay = 0 AND arr_delay = 0) AS ontime_flights
FROM flights WHERE carrier IS NOT NULL GROUP BY carrier"""


def carrier_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier: flights, routes, cancellations, mean delay, on-time flights."""
    return punctuality.carrier_scorecard(_flights(spark, base_dir))


AIRPORT_SCORECARD_SQL = f"""WITH {MOVEMENTS_CTE},
deps AS (SELECT origin AS airport, count(dep_delay) AS rated_departures,
                count(*) FILTER (WHERE dep_delay = 0) AS ontime_departures
         FROM flights WHERE origin IS NOT NULL GROUP BY origin)
SELECT m.airport, m.departures, m.arrivals, m.movements,
       CAST(row_number() OVER (ORDER BY m.movements DESC, m.airport) AS BIGINT) AS traffic_rank,
       coalesce(d.rated_departures, 0) AS rated_departures,
       coalesce(d.ontime_departures, 0) AS ontime_departures,
       CASE WHEN coalesce(d.rated_departures, 0) > 0
            THEN CAST(d.ontime_departures AS DOUBLE) / d.rated_departures END AS ontime_rate
FROM movements m LEFT JOIN deps d ON m.airport = d.airport"""


def airport_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport: traffic, traffic rank and on-time departure record."""
    return punctuality.airport_scorecard(_flights(spark, base_dir))


ROUTE_DELAY_OUTLIERS_SQL = f"""WITH {FLIGHTS_CTE},
known AS (SELECT * FROM flights
          WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL),
stats AS (SELECT origin, dest, count(*) AS n, avg(arr_delay) AS route_mean,
                 stddev_pop(arr_delay) AS sd
          FROM known GROUP BY origin, dest)
SELECT leg_id, k.origin, k.dest, arr_delay, route_mean, (arr_delay - route_mean) / sd AS z
FROM known k JOIN stats s ON k.origin = s.origin AND k.dest = s.dest
WHERE n >= 30 AND sd > 0 AND (arr_delay - route_mean) / sd > 3"""


def route_delay_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights more than three standard deviations above their route's mean delay."""
    return punctuality.route_delay_outliers(_flights(spark, base_dir))


CARRIER_MEDIAN_DELAY_SQL = f"""WITH {FLIGHTS_CTE}
SELECT carrier, count(*) AS flights, quantile_disc(leg_delay, 0.5) AS median_leg_delay
FROM flights WHERE carrier IS NOT NULL AND leg_delay IS NOT NULL GROUP BY carrier"""


def carrier_median_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact lower median of signed arrival delay per carrier."""
    return punctuality.carrier_median_delay(_flights(spark, base_dir))


ONTIME_ROLLUP_SQL = f"""WITH {FLIGHTS_CTE}
SELECT carrier, origin AS airport, month, count(*) AS departures,
       CAST(count(*) FILTER (dep_delay = 0) AS BIGINT) AS ontime_departures,
       count(*) FILTER (dep_delay = 0) / count(*) AS ontime_rate
FROM (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM flights
      WHERE carrier IS NOT NULL AND origin IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL)
GROUP BY CUBE (carrier, origin, month)"""


def ontime_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time departure rate by carrier, airport and month, with all totals."""
    return punctuality.ontime_rollup(_flights(spark, base_dir))
