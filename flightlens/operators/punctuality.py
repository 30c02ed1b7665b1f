"""Punctuality: on-time counts, rates, mean delays and their rankings.

On time means exactly zero minutes: an early (negative) delay never
qualifies.  Each question needs its own fields to be known, so validity is
checked per question, never with a global drop of incomplete rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import dep_hour
from flightlens.operators.ranking import collapse_ties, global_rank, top_n, top_n_per_group
from flightlens.operators.traffic import airport_traffic


def _known(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def departed_on_time() -> Column:
    """Departure delay exactly zero."""
    return F.col("dep_delay") == 0


def fully_on_time() -> Column:
    """Departure and arrival delay both exactly zero."""
    return (F.col("dep_delay") == 0) & (F.col("arr_delay") == 0)


def ontime_counts(flights: DataFrame, keys: Sequence[str], condition: Column,
                  needs: Sequence[str]) -> DataFrame:
    """Count flights meeting ``condition`` per key; keys with none are absent.

    ``needs`` lists the fields that must be known for a flight to be judged.
    """
    return (flights.where(_known(*keys, *needs) & condition)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("ontime_flights")))


def ontime_counts_by_carrier(flights: DataFrame) -> DataFrame:
    return ontime_counts(flights, ["carrier"], fully_on_time(), ["dep_delay", "arr_delay"])


def ontime_counts_by_origin_carrier(flights: DataFrame) -> DataFrame:
    return ontime_counts(flights, ["origin", "carrier"], departed_on_time(), ["dep_delay"])


def ontime_counts_by_origin_dest(flights: DataFrame) -> DataFrame:
    return ontime_counts(flights, ["origin", "dest"], departed_on_time(), ["dep_delay"])


def _ties(ties: str) -> bool:
    if ties not in ("keep", "collapse"):
        raise ValueError("ties must be 'keep' or 'collapse'")
    return ties == "collapse"


def top_ontime_carriers(flights: DataFrame, n: int = 10, ties: str = "keep") -> DataFrame:
    """The ``n`` carriers with the most fully on-time flights, ranked 1..n."""
    counts = ontime_counts_by_carrier(flights)
    if _ties(ties):
        counts = collapse_ties(counts, [], "ontime_flights", "carrier")
    ranked = top_n(counts, "ontime_flights", n, ["carrier"])
    return ranked.select("carrier", "ontime_flights", F.col("rank").cast("int"))


def _top_items_by_origin(counts: DataFrame, item: str, n: int, ties: str) -> DataFrame:
    if _ties(ties):
        counts = collapse_ties(counts, ["origin"], "ontime_flights", item)
    ranked = top_n_per_group(counts, ["origin"], "ontime_flights", n, [item])
    return ranked.select("origin", item, "ontime_flights", F.col("rank").cast("int"))


def top_carriers_by_origin(flights: DataFrame, n: int = 10, ties: str = "keep") -> DataFrame:
    """Per origin, the ``n`` carriers with the most zero-delay departures."""
    return _top_items_by_origin(ontime_counts_by_origin_carrier(flights), "carrier", n, ties)


def top_destinations_by_origin(flights: DataFrame, n: int = 10, ties: str = "keep") -> DataFrame:
    """Per origin, the ``n`` destinations with the most zero-delay departures."""
    return _top_items_by_origin(ontime_counts_by_origin_dest(flights), "dest", n, ties)


def mean_arrival_delay(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per directed route and carrier."""
    return (flights.where(_known("origin", "dest", "carrier", "arr_delay"))
            .groupBy("origin", "dest", "carrier")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("arr_delay").alias("mean_arr_delay")))


def route_carrier_delays(flights: DataFrame, n: int = 10, keep: str = "highest",
                         ties: str = "keep") -> DataFrame:
    """Per directed route, carriers ranked by mean arrival delay, ``n`` kept.

    ``keep="highest"`` ranks the worst mean first, so routes with more than
    ``n`` carriers drop their most punctual ones; ``"lowest"`` ranks the most
    punctual first.  ``ties="collapse"`` keeps one carrier (the greatest
    code) per distinct mean on a route.
    """
    if keep not in ("highest", "lowest"):
        raise ValueError("keep must be 'highest' or 'lowest'")
    means = mean_arrival_delay(flights)
    if _ties(ties):
        means = collapse_ties(means, ["origin", "dest"], "mean_arr_delay", "carrier")
    ranked = top_n_per_group(means, ["origin", "dest"], "mean_arr_delay", n, ["carrier"],
                             descending=(keep == "highest"))
    return ranked.select("origin", "dest", "carrier", "mean_arr_delay", F.col("rank").cast("int"))


def carrier_ontime_rate(flights: DataFrame) -> DataFrame:
    """Per carrier, rated flights (both delays known), on-time flights and rate."""
    rated = flights.where(_known("carrier", "dep_delay", "arr_delay"))
    return (rated.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("rated_flights"),
                 F.count_if(fully_on_time()).alias("ontime_flights"))
            .withColumn("ontime_rate", F.col("ontime_flights") / F.col("rated_flights")))


def route_ontime_rate(flights: DataFrame) -> DataFrame:
    """Per directed route: flights with both delays known, fully on-time
    flights among them and the on-time rate."""
    rated = flights.where(_known("origin", "dest", "dep_delay", "arr_delay"))
    return (rated.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("rated_flights"),
                 F.count_if(fully_on_time()).alias("ontime_flights"))
            .withColumn("ontime_rate", F.col("ontime_flights") / F.col("rated_flights")))


def monthly_carrier_ontime(flights: DataFrame) -> DataFrame:
    """Rated flights, on-time flights and rate per carrier and calendar month."""
    rated = flights.where(_known("carrier", "flight_date", "dep_delay", "arr_delay"))
    return (rated.withColumn("month", F.trunc("flight_date", "month"))
            .groupBy("carrier", "month")
            .agg(F.count(F.lit(1)).alias("rated_flights"),
                 F.count_if(fully_on_time()).alias("ontime_flights"))
            .withColumn("ontime_rate", F.col("ontime_flights") / F.col("rated_flights")))


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Flights and mean departure and signed arrival delay per departure hour."""
    return (flights.withColumn("hour", dep_hour("dep_time"))
            .where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("mean_dep_delay"),
                 F.avg("leg_delay").alias("mean_leg_delay")))


def carrier_share_by_origin(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the departures at each origin.

    The per-origin total is a window over the already aggregated
    (origin, carrier) rows, so it never sees individual flights.
    """
    per_carrier = (flights.where(_known("origin", "carrier"))
                   .groupBy("origin", "carrier")
                   .agg(F.count(F.lit(1)).alias("departures")))
    total = F.sum("departures").over(Window.partitionBy("origin"))
    return per_carrier.withColumn("share", F.col("departures") / total)


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, routes, cancellations, mean delay, on-time flights.

    Aggregated per (carrier, route) first and then per carrier, so distinct
    routes come from a grouping rather than a distinct count over flights.
    """
    known_route = _known("origin", "dest")
    per_route = (flights.where(F.col("carrier").isNotNull())
                 .withColumn("_route", F.when(known_route, F.struct("origin", "dest")))
                 .groupBy("carrier", "_route")
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.count_if(F.col("cancelled")).alias("cancelled"),
                      F.sum("arr_delay").alias("_delay_sum"),
                      F.count("arr_delay").alias("_delay_n"),
                      F.count_if(_known("dep_delay", "arr_delay") & fully_on_time())
                       .alias("ontime_flights")))
    return (per_route.groupBy("carrier")
            .agg(F.sum("flights").cast("long").alias("flights"),
                 F.count("_route").alias("routes"),
                 F.sum("cancelled").cast("long").alias("cancelled"),
                 F.try_divide(F.sum("_delay_sum"), F.sum("_delay_n")).alias("mean_arr_delay"),
                 F.sum("ontime_flights").cast("long").alias("ontime_flights")))


def airport_scorecard(flights: DataFrame) -> DataFrame:
    """Per airport: traffic, traffic rank and on-time departure record."""
    traffic = global_rank(airport_traffic(flights), "movements", ["airport"],
                          rank_col="traffic_rank")
    departures = (flights.where(F.col("origin").isNotNull())
                  .groupBy(F.col("origin").alias("airport"))
                  .agg(F.count("dep_delay").alias("rated_departures"),
                       F.count_if(departed_on_time()).alias("ontime_departures")))
    return (traffic.join(departures, "airport", "left")
            .select("airport", "departures", "arrivals", "movements", "traffic_rank",
                    F.coalesce("rated_departures", F.lit(0)).alias("rated_departures"),
                    F.coalesce("ontime_departures", F.lit(0)).alias("ontime_departures"))
            .withColumn("ontime_rate",
                        F.when(F.col("rated_departures") > 0,
                               F.col("ontime_departures") / F.col("rated_departures"))))


def route_delay_outliers(flights: DataFrame, min_flights: int = 30,
                         threshold: float = 3.0) -> DataFrame:
    """Flights whose arrival delay is more than ``threshold`` standard
    deviations above their route's mean, on routes with enough flights.

    Route statistics are one row per route; adaptive execution broadcasts
    them when their measured size allows and otherwise joins by route, with
    hot routes split by the skew-join handling.
    """
    known = flights.where(_known("origin", "dest", "arr_delay"))
    stats = (known.groupBy("origin", "dest")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.avg("arr_delay").alias("route_mean"),
                  F.stddev_pop("arr_delay").alias("_sd"))
             .where((F.col("_n") >= min_flights) & (F.col("_sd") > 0)))
    return (known.select("leg_id", "origin", "dest", "arr_delay")
            .join(stats, ["origin", "dest"])
            .withColumn("z", (F.col("arr_delay") - F.col("route_mean")) / F.col("_sd"))
            .where(F.col("z") > threshold)
            .select("leg_id", "origin", "dest", "arr_delay", "route_mean", "z"))


def lower_median(df: DataFrame, keys: Sequence[str], value: str,
                 out_col: str = "median") -> DataFrame:
    """Exact lower median per group with the group size in ``flights``.

    The smallest value v with at least half of the group's values at most v.
    Works on the per-group histogram of values, so a hot group is first
    reduced to its distinct values by a partial aggregation and no task ever
    holds a group's rows.
    """
    hist = (df.where(_known(*keys, value))
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_k")))
    upto = Window.partitionBy(*keys).orderBy(F.col(value).asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = (hist.withColumn("_cum", F.sum("_k").over(upto))
               .withColumn("_n", F.sum("_k").over(whole)))
    return (cum.where(F.col("_cum") * 2 >= F.col("_n"))
            .groupBy(*keys)
            .agg(F.max("_n").cast("long").alias("flights"), F.min(value).alias(out_col)))


def carrier_median_delay(flights: DataFrame) -> DataFrame:
    """Exact lower median of signed arrival delay per carrier."""
    return lower_median(flights, ["carrier"], "leg_delay", "median_leg_delay")


def ontime_rollup(flights: DataFrame) -> DataFrame:
    """Departures and on-time rate by carrier, airport and month, with the totals of every combination.

    A null in a key column stands for all its values.  Flights are counted by all three
    keys first; only those counts are added up for the eight combinations.
    """
    known = flights.dropna(subset=["carrier", "origin", "flight_date", "dep_delay"])
    cells = (known.groupBy("carrier", F.col("origin").alias("airport"), F.trunc("flight_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("dep_delay") == 0).alias("ontime")))
    return (cells.cube("carrier", "airport", "month")
            .agg(F.sum("n").alias("departures"), F.sum("ontime").alias("ontime_departures"))
            .withColumn("ontime_rate", F.col("ontime_departures") / F.col("departures")))
