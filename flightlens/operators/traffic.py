"""Airport traffic: movements, busiest airports and traffic concentration.

A movement is one end of a flight: the origin counts a departure and the
destination an arrival, each only when the code is known.  Codes compare as
stored, so case and padding matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.ranking import (
    collapse_ties,
    fraction_cut,
    global_rank,
    rank_offsets,
    top_n,
)


def airport_movements(flights: DataFrame) -> DataFrame:
    """One row per known flight end: ``airport``, ``departure``, ``arrival``.

    ``departure``/``arrival`` are 1/0 flags.  Both ends of a flight come out
    of one generator, so the input is scanned once.
    """
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("departure"),
                 F.lit(0).alias("arrival")),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("departure"),
                 F.lit(1).alias("arrival")),
    )
    return (flights.select(F.inline(ends))
                   .where(F.col("airport").isNotNull()))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements for every airport, no limit.

    Partial aggregation before the shuffle collapses a hub's millions of
    movements into one row per task.
    """
    return (airport_movements(flights)
            .groupBy("airport")
            .agg(F.sum("departure").cast("long").alias("departures"),
                 F.sum("arrival").cast("long").alias("arrivals"))
            .withColumn("movements", F.col("departures") + F.col("arrivals")))


def movements_per_airport(flights: DataFrame) -> DataFrame:
    """``airport, movements`` for every airport."""
    return (airport_movements(flights).groupBy("airport")
            .agg(F.count(F.lit(1)).alias("movements")))


def top_airports(flights: DataFrame, n: int = 1000, ties: str = "keep") -> DataFrame:
    """The ``n`` busiest airports by movements, ranked 1..n.

    ``ties="keep"`` gives tied airports separate ranks in code order;
    ``ties="collapse"`` keeps one airport per distinct count, the greatest code.
    """
    counts = movements_per_airport(flights)
    if ties == "collapse":
        counts = collapse_ties(counts, [], "movements", "airport")
    elif ties != "keep":
        raise ValueError("ties must be 'keep' or 'collapse'")
    ranked = top_n(counts, "movements", n, ["airport"])
    return ranked.select("airport", "movements", F.col("rank").cast("int").alias("rank"))


def traffic_rank_split(flights: DataFrame, top_fraction: float = 0.2) -> DataFrame:
    """Every airport with its traffic rank and whether it is in the top fifth.

    rank orders by movements descending, ties by code; the top group holds
    ranks 1..floor(airports x top_fraction).
    """
    counts = movements_per_airport(flights)
    ranked = global_rank(counts, "movements", ["airport"], keep_total="_airports")
    return ranked.select(
        "airport", "movements", "rank",
        (F.col("rank") <= fraction_cut("_airports", top_fraction)).alias("in_top"))


def concentration(counts: DataFrame, metric: str = "movements",
                  top_fraction: float = 0.2) -> DataFrame:
    """How much of the total the top fraction of items carries.

    ``counts`` holds one row per item with its ``metric``.  Items are ranked
    by metric descending; the top group is the first
    ``floor(items x top_fraction)``.  Works on the histogram of metric
    values: each value contributes ``value x`` the number of its items that
    fall before the cut.  One row, or none for empty input.
    """
    hist = rank_offsets(counts, metric)
    cut = fraction_cut("_all", top_fraction)
    in_top = F.greatest(F.least(cut - F.col("_before"), F.col("_items")), F.lit(0))
    summary = hist.agg(
        F.max("_all").alias("airports"),
        F.sum(F.col(metric) * F.col("_items")).cast("long").alias("total_movements"),
        F.sum(F.col(metric) * in_top).cast("long").alias("top_movements"))
    return (summary.where(F.col("airports") > 0)
            .withColumn("rest_movements", F.col("total_movements") - F.col("top_movements"))
            .withColumn("top_share", F.try_divide("top_movements", "total_movements").cast("double"))
            .withColumn("rest_share", F.try_divide("rest_movements", "total_movements").cast("double"))
            .select("airports", "total_movements", "top_movements", "rest_movements",
                    "top_share", "rest_share"))


def traffic_concentration(flights: DataFrame, top_fraction: float = 0.2,
                          ties: str = "keep") -> DataFrame:
    """Share of all movements carried by the top fifth of airports.

    With ``ties="collapse"`` only one airport per distinct count takes part.
    """
    counts = movements_per_airport(flights)
    if ties == "collapse":
        counts = collapse_ties(counts, [], "movements", "airport")
    elif ties != "keep":
        raise ValueError("ties must be 'keep' or 'collapse'")
    return concentration(counts, "movements", top_fraction)


CONCENTRATION_LABELS = ("airports", "total_movements", "top_movements",
                        "rest_movements", "top_share", "rest_share")


def concentration_report(summary: DataFrame) -> DataFrame:
    """The concentration row as six ``(label, value)`` rows in report order."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in CONCENTRATION_LABELS)
    return (summary.selectExpr(f"stack({len(CONCENTRATION_LABELS)}, {pairs}) AS (label, value)"))


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Movements per airport per flight date, for dated flights."""
    dated = flights.where(F.col("flight_date").isNotNull())
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.col("flight_date")),
        F.struct(F.col("dest").alias("airport"), F.col("flight_date")),
    )
    return (dated.select(F.inline(ends))
                 .where(F.col("airport").isNotNull())
                 .groupBy("airport", "flight_date")
                 .agg(F.count(F.lit(1)).alias("movements")))


def route_traffic(flights: DataFrame) -> DataFrame:
    """Flights, distinct carriers and cancellations per directed route.

    Two-level aggregation: per (route, carrier) first, then per route, which
    counts distinct carriers without duplicating rows for a distinct count.
    """
    per_carrier = (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
                   .groupBy("origin", "dest", "carrier")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.count_if(F.col("cancelled")).alias("cancelled")))
    return (per_carrier.groupBy("origin", "dest")
            .agg(F.sum("flights").cast("long").alias("flights"),
                 F.count("carrier").alias("carriers"),
                 F.sum("cancelled").cast("long").alias("cancelled")))


def undirected_route_traffic(flights: DataFrame) -> DataFrame:
    """Flights per airport pair with both directions counted together."""
    known = flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    forward = F.col("origin") <= F.col("dest")
    return (known.select(
                F.least("origin", "dest").alias("airport_a"),
                F.greatest("origin", "dest").alias("airport_b"),
                forward.alias("a_to_b"))
            .groupBy("airport_a", "airport_b")
            .agg(F.count_if("a_to_b").alias("a_to_b"),
                 F.count_if(~F.col("a_to_b")).alias("b_to_a"))
            .withColumn("flights", F.col("a_to_b") + F.col("b_to_a")))

