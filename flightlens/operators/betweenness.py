"""How many of the shortest connections between other airports lead through each one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.network import airports, route_counts, route_weights


def betweenness(flights: DataFrame) -> DataFrame:
    """Each airport's share of the shortest routes between all ordered pairs of others.

    A route is shortest if no other takes fewer flights; a pair with several gives each
    an equal part.  One search runs from all airports at once: rounds outwards count the
    shortest routes to each airport, and rounds back add up what lies behind it.  Tables
    hold one row for each pair of airports, however many flights there are.  Returns
    ``airport``, ``pairs`` (the sum of its parts) and ``share`` of all such pairs, which
    is 0 where fewer than three airports exist.
    """
    counts = route_counts(flights)
    nodes = airports(counts).checkpoint()
    routes = route_weights(counts).select("src", "dst").checkpoint()
    levels = [nodes.select(F.col("airport").alias("start"), "airport", F.lit(1.0).alias("ways")).checkpoint()]
    while not levels[-1].isEmpty():
        reached = reduce(DataFrame.unionByName, levels).select("start", "airport")
        levels.append(levels[-1].join(routes, F.col("airport") == F.col("src"))
                      .groupBy("start", F.col("dst").alias("airport")).agg(F.sum("ways").alias("ways"))
                      .join(reached, ["start", "airport"], "left_anti").checkpoint())
    # What each airport passes on to those behind it, from the farthest level inwards.
    behind = levels.pop().withColumn("through", F.lit(0.0))
    found = []
    for level in reversed(levels[1:]):
        onward = behind.select("start", F.col("airport").alias("dst"), ((1 + F.col("through")) / F.col("ways")).alias("part"))
        passed = (routes.join(onward, "dst").groupBy("start", F.col("src").alias("airport")).agg(F.sum("part").alias("parts")))
        behind = (level.join(passed, ["start", "airport"], "left")
                  .select("start", "airport", "ways", (F.col("ways") * F.coalesce("parts", F.lit(0.0))).alias("through")).checkpoint())
        found.append(behind.select("airport", "through"))
    count = nodes.count()
    total = reduce(DataFrame.unionByName, found, nodes.select("airport", F.lit(0.0).alias("through")))
    return (total.groupBy("airport").agg(F.sum("through").alias("pairs"))
            .withColumn("share", F.col("pairs") / max((count - 1) * (count - 2), 1)))
