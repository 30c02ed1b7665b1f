"""Steady periods, traffic to come, and carriers compared on equal routes."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.traffic import daily_airport_traffic


def cheapest_split(counts: np.ndarray, sums: np.ndarray, penalty: float, squares: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Cut a series into periods [start, end) with the least total cost.

    A period costs the squared deviations of its values from their mean plus ``penalty``.
    ``counts``, ``sums`` and ``squares`` add up the values of each place; without
    ``squares``, all values are 0 or 1, so that k ones among n values deviate by
    k (n - k) / n.  The best split up to each place extends the best one up to an
    earlier place.
    """
    n, k, q = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, sums, sums if squares is None else squares))
    cost, start = np.zeros(len(n)), np.zeros(len(n), int)
    for end in range(1, len(n)):
        size, inside = n[end] - n[:end], k[end] - k[:end]
        total = cost[:end] + q[end] - q[:end] - inside * inside / size + penalty
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    periods, end = [], len(n) - 1
    while end:
        periods.append((int(start[end]), end))
        end = start[end]
    return periods[::-1]


def ontime_rate_periods(flights: DataFrame, penalty: float = 4.0) -> DataFrame:
    """Per origin airport, the periods between lasting changes of its on-time departure rate.

    Flights are counted by airport and day first, so an airport's group has one row
    for each day, however many flights it has.
    """
    known = flights.where(F.col("origin").isNotNull() & F.col("flight_date").isNotNull() & F.col("dep_delay").isNotNull())
    days = (known.groupBy(F.col("origin").alias("airport"), "flight_date")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("dep_delay") == 0).alias("ontime")))

    def split(airport: pd.DataFrame) -> pd.DataFrame:
        airport = airport.sort_values("flight_date")
        periods = cheapest_split(airport["flights"].to_numpy(), airport["ontime"].to_numpy(), penalty)
        rows = [(part["airport"].iloc[0], part["flight_date"].iloc[0], part["flight_date"].iloc[-1],
                 part["flights"].sum(), part["ontime"].sum() / part["flights"].sum())
                for part in (airport.iloc[start:end] for start, end in periods)]
        return pd.DataFrame(rows, columns=["airport", "from_date", "to_date", "departures", "ontime_rate"])

    return days.groupBy("airport").applyInPandas(
        split, "airport string, from_date date, to_date date, departures long, ontime_rate double")


def route_delay_changes(flights: DataFrame, strength: float = 12.0) -> DataFrame:
    """Dates from which on the mean arrival delay of a directed route was lastingly another one.

    A change must explain ``strength`` times the variance of the route's delays.  Each
    row compares the period that begins on ``change_date`` with the one before it.
    Flights are reduced to sums by route and day first.
    """
    known = flights.dropna(subset=["origin", "dest", "flight_date", "arr_delay"])
    days = known.groupBy("origin", "dest", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("arr_delay").alias("delay"), F.sum(F.col("arr_delay") ** 2).alias("squares"))

    def split(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("flight_date")
        n, total, squares = (route[c].to_numpy(float) for c in ("flights", "delay", "squares"))
        variance = squares.sum() / n.sum() - (total.sum() / n.sum()) ** 2
        periods = cheapest_split(n, total, strength * variance, squares) if variance > 0 else []
        sizes = [(int(n[a:b].sum()), total[a:b].sum() / n[a:b].sum()) for a, b in periods]
        rows = [(route["origin"].iloc[0], route["dest"].iloc[0], route["flight_date"].iloc[start], *before, *after)
                for (start, _), before, after in zip(periods[1:], sizes, sizes[1:])]
        return pd.DataFrame(rows, columns=["origin", "dest", "change_date", "flights_before", "mean_before", "flights_after", "mean_after"])

    return days.groupBy("origin", "dest").applyInPandas(
        split, "origin string, dest string, change_date date, flights_before long, mean_before double, flights_after long, mean_after double")


def traffic_forecast(flights: DataFrame, first_day: date, days: int = 30, recent_days: int = 28) -> DataFrame:
    """Expected departures plus arrivals of each airport on ``days`` days from ``first_day``.

    Learns from flights before ``first_day`` only.  An airport keeps its share of all
    traffic; the level is that of the network's last ``recent_days``, which a small
    airport's own few flights could not tell, and weekdays differ as they did so far.
    """
    past = daily_airport_traffic(flights.where(F.col("flight_date") < F.lit(first_day)))
    total = past.groupBy("flight_date").agg(F.sum("movements").alias("movements"))
    # From here on there is one row for each day or weekday.
    calendar = (past.agg(F.min("flight_date").alias("first")).where("first is not null")
                .select(F.explode(F.sequence("first", F.date_sub(F.lit(first_day), 1))).alias("flight_date"))
                .join(total, "flight_date", "left").na.fill(0, ["movements"]))
    recent = F.when(F.col("flight_date") >= F.date_sub(F.lit(first_day), recent_days), F.col("movements"))
    level = calendar.agg(F.avg(recent).alias("level"), F.avg("movements").alias("mean"), F.sum("movements").alias("all"))
    weekdays = calendar.groupBy(F.weekday("flight_date").alias("weekday")).agg(F.avg("movements").alias("on_weekday"))
    dates = F.explode(F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))).alias("flight_date")
    factor = F.coalesce(F.col("on_weekday") / F.col("mean"), F.lit(1.0))
    ahead = (level.select("*", dates).withColumn("weekday", F.weekday("flight_date")).join(weekdays, "weekday", "left")
             .select("flight_date", (F.col("level") * factor / F.col("all")).alias("scale")))
    return (past.groupBy("airport").agg(F.sum("movements").alias("movements")).select("airport", "movements", dates)
            .join(ahead, "flight_date")
            .select("airport", "flight_date", (F.col("movements") * F.col("scale")).alias("predicted_movements")))


def fitted_effects(shared: np.ndarray, flights: np.ndarray, excess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares effects of carriers once routes are accounted for, and their peer groups.

    ``shared`` holds, for two carriers, the sum over routes of the product of their
    flights divided by all flights; ``excess`` their delay beyond the routes' means.
    Within a group of peers the effects average 0 over the flights.
    """
    group = np.arange(len(flights))
    while (least := np.where(shared > 0, group, len(group)).min(axis=1)).tolist() != group.tolist():
        group = least
    effects = np.linalg.lstsq(np.diag(flights) - shared, excess, rcond=None)[0]
    for name in np.unique(group):
        peers = group == name
        effects[peers] -= np.average(effects[peers], weights=flights[peers])
    return effects, group


def like_for_like_delays(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of each carrier, and what it would be if all flew the same routes.

    Delays are fitted by least squares as an effect of the route plus one of the
    carrier.  Flights are reduced to sums by route and carrier, and those to one row
    for each pair of carriers that share a route; only this table, whose size the
    number of carriers decides, is solved in one piece.
    """
    known = flights.dropna(subset=["carrier", "origin", "dest", "arr_delay"])
    cells = known.groupBy("origin", "dest", "carrier").agg(F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("delay"))
    routes = cells.groupBy("origin", "dest").agg(
        F.sum("n").alias("all"), F.sum("delay").alias("total"),
        F.collect_list(F.struct("carrier", "n", "delay")).alias("carriers"))
    pairs = (routes.select("all", "total", "carriers", F.explode("carriers").alias("a"))
             .select("all", "total", "a", F.explode("carriers").alias("b")))
    own = F.col("a.carrier") == F.col("b.carrier")
    table = pairs.groupBy(F.col("a.carrier").alias("carrier"), F.col("b.carrier").alias("peer")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("all")).alias("shared"),
        F.sum(F.when(own, F.col("a.n"))).alias("flights"), F.sum(F.when(own, F.col("a.delay"))).alias("delay"),
        F.sum(F.when(own, F.col("a.delay") - F.col("a.n") * F.col("total") / F.col("all"))).alias("excess"))

    def solve(table: pd.DataFrame) -> pd.DataFrame:
        rows = table[table["carrier"] == table["peer"]].sort_values("carrier", key=lambda c: c.str.encode("utf-8"))
        names = rows["carrier"].tolist()
        shared = table.pivot(index="carrier", columns="peer", values="shared").reindex(index=names, columns=names).fillna(0)
        count, delay = rows["flights"].to_numpy(float), rows["delay"].to_numpy()
        effects, group = fitted_effects(shared.to_numpy(), count, rows["excess"].to_numpy())
        means = np.bincount(group, delay, len(names)) / np.maximum(np.bincount(group, count, len(names)), 1)
        return pd.DataFrame({"carrier": names, "flights": rows["flights"].to_numpy(int), "mean_arr_delay": delay / count,
                             "adjusted_delay": means[group] + effects, "peer_group": [names[g] for g in group]})

    return table.groupBy().applyInPandas(
        solve, "carrier string, flights long, mean_arr_delay double, adjusted_delay double, peer_group string")
