"""Route-network queries over flight_legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import network
from flightlens.operators.betweenness import betweenness
from flightlens.operators.communities import communities
from flightlens.operators.dedupe import flights
from flightlens.plans.traffic import FLIGHTS_CTE
from flightlens.sources.tables import read_flight_legs


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(read_flight_legs(spark, base_dir))


def airport_hub_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports ranked by a random-surfer score over flights."""
    return network.hub_rank(_flights(spark, base_dir))


def min_legs_between_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest flights between every ordered pair of connected airports."""
    return network.fewest_legs(_flights(spark, base_dir))


# Reachability closure over undirected links; a recursive UNION keeps each
# (airport, reachable airport) pair once, so it ends after the diameter.
ROUTE_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {FLIGHTS_CTE},
nodes AS (SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
          UNION SELECT dest FROM flights WHERE dest IS NOT NULL),
links AS (SELECT origin AS a, dest AS b FROM flights
          WHERE origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
          UNION SELECT dest, origin FROM flights
          WHERE origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest),
reach(airport, other) AS (
  SELECT airport, airport FROM nodes
  UNION
  SELECT r.airport, l.b FROM reach r JOIN links l ON r.other = l.a),
labelled AS (SELECT airport, min(other) AS component FROM reach GROUP BY airport)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS component_size
FROM labelled"""


def route_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports grouped into components connected by routes in either direction."""
    return network.components(_flights(spark, base_dir))


HUB_CLOSURE_IMPACT_SQL = f"""WITH {FLIGHTS_CTE},
nodes AS (SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
          UNION SELECT dest FROM flights WHERE dest IS NOT NULL),
routes AS (SELECT DISTINCT origin AS a, dest AS b FROM flights WHERE origin <> dest),
links AS (SELECT i.a, i.b AS via, o.b FROM routes i JOIN routes o ON i.b = o.a
          WHERE i.a <> o.b AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.a = i.a AND r.b = o.b)),
sole AS (SELECT a, b, min(via) AS via FROM links GROUP BY a, b HAVING count(*) = 1)
SELECT airport, (SELECT count(*) FROM links WHERE via = airport) AS connected_pairs,
       (SELECT count(*) FROM sole WHERE via = airport) AS dependent_pairs
FROM nodes"""


def hub_closure_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport, the airport pairs it connects with one stop and those that would
    lose their only such connection if it closed."""
    return network.hub_closures(_flights(spark, base_dir))


def airport_betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of shortest routes between other airports that leads through each one."""
    return betweenness(_flights(spark, base_dir))


def airport_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of airports with dense traffic among them."""
    return communities(_flights(spark, base_dir))
