"""The route network: airports as nodes, flights as directed edges.

The graph algorithms iterate DataFrame joins and aggregations.  Each round's
result is checkpointed into the shared checkpoint folder, which cuts the
lineage so plans stay small and a lost executor never forces a replay of
earlier rounds.  Only scalars (a residual, a count of changes) reach the
driver to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.ranking import global_rank
from flightlens.session import shared_root


def _checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def airports(flights: DataFrame) -> DataFrame:
    """Every airport that is a known origin or destination."""
    return (flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
            .where(F.col("airport").isNotNull())
            .distinct())


def route_counts(flights: DataFrame) -> DataFrame:
    """``origin, dest, weight``: flights per pair of codes, unknown ones included.

    Checkpointed, so that everything derived from it reads the flights once.
    """
    return _checkpointed(flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("weight")))


def route_weights(counts: DataFrame) -> DataFrame:
    """``src, dst, weight``: flights per directed route between different airports."""
    return (counts.where(F.col("origin") != F.col("dest"))
            .select(F.col("origin").alias("src"), F.col("dest").alias("dst"), "weight"))


def hub_rank(flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Random-surfer (PageRank) score of every airport, weighted by flights.

    score(v) = (1 - d)/N + d * (sum_a score(a) w(a,v)/W(a) + dangling/N),
    where airports without outgoing routes spread their score evenly.
    Iterates until the L1 change between rounds falls below ``tolerance``.
    Only the route-weight aggregation grows with the flights; the rounds run
    over one row per route and per airport.  Returns ``airport, score,
    rank`` with rank 1 the highest score, ties by code.
    """
    counts = route_counts(flights)
    nodes = _checkpointed(airports(counts))
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"), F.lit(1).alias("rank")).limit(0)
    weights = route_weights(counts)
    out_weight = weights.groupBy("src").agg(F.sum("weight").alias("_out"))
    edges = _checkpointed(
        weights.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    # Start from each airport's share of inbound route weight (mixed with the
    # uniform share): much closer to the fixed point than uniform, so fewer
    # rounds; the fixed point itself does not depend on the start.
    inbound = weights.groupBy(F.col("dst").alias("airport")).agg(F.sum("weight").alias("_w"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    start = (F.lit(1.0 - damping) / n + F.lit(damping) * F.coalesce("_w", F.lit(0)) / total
             if total else F.lit(1.0 / n))
    scores = _checkpointed(nodes.join(inbound, "airport", "left")
                           .select("airport", start.cast("double").alias("score")))
    previous = None
    while True:
        flow = (scores.join(edges, scores.airport == edges.src)
                .groupBy(F.col("dst").alias("airport"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        # One job yields both the mass passed along routes (for the dangling
        # share) and the L1 change of the scores since the previous round.
        probe = flow.agg(F.lit("passed").alias("k"), F.sum("_in").alias("v"))
        if previous is not None:
            probe = probe.unionByName(
                scores.join(previous.withColumnRenamed("score", "_old"), "airport")
                .agg(F.lit("change").alias("k"),
                     F.sum(F.abs(F.col("score") - F.col("_old"))).alias("v")))
        values = {r.k: (r.v or 0.0) for r in probe.collect()}
        if previous is not None and values["change"] < tolerance:
            break
        base = (1.0 - damping) / n + damping * max(0.0, 1.0 - values["passed"]) / n
        previous = scores
        scores = _checkpointed(
            nodes.join(flow, "airport", "left")
            .select("airport", (F.lit(base) + F.lit(damping)
                                * F.coalesce("_in", F.lit(0.0))).alias("score")))
    ranked = global_rank(scores, "score", ["airport"])
    return ranked.select("airport", "score", F.col("rank").cast("int"))


def fewest_legs(flights: DataFrame) -> DataFrame:
    """For every ordered pair of different airports connected by routes, the
    fewest flights needed: a breadth-first search from all airports at once.

    Round k joins the pairs first reached in round k - 1 with the routes and
    keeps pairs not reached before.  Stops when a round finds nothing new.
    """
    routes = route_weights(route_counts(flights)).select("src", "dst")
    reached = _checkpointed(routes.select(F.col("src").alias("from_airport"),
                                          F.col("dst").alias("to_airport"),
                                          F.lit(1).alias("legs")))
    frontier = reached
    legs = 1
    while True:
        legs += 1
        step = (frontier.join(routes, frontier.to_airport == routes.src)
                .select("from_airport", F.col("dst").alias("to_airport"))
                .where(F.col("from_airport") != F.col("to_airport"))
                .distinct()
                .join(reached.select("from_airport", "to_airport"),
                      ["from_airport", "to_airport"], "left_anti")
                .withColumn("legs", F.lit(legs)))
        frontier = _checkpointed(step)
        if frontier.isEmpty():
            break
        reached = _checkpointed(reached.unionByName(frontier))
    return reached.select("from_airport", "to_airport", F.col("legs").cast("int"))


def components(flights: DataFrame) -> DataFrame:
    """Connected components of airports linked by routes in either direction.

    Min-label propagation: every airport starts with its own code and takes
    the smallest label among itself and its neighbours until no label
    changes.  ``component`` is the smallest code in the component and
    ``component_size`` its number of airports.
    """
    counts = route_counts(flights)
    nodes = airports(counts)
    pairs = route_weights(counts).select("src", "dst")
    links = _checkpointed(pairs.unionByName(pairs.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst")))
                          .distinct())
    labels = _checkpointed(nodes.select("airport", F.col("airport").alias("label")))
    while True:
        offered = (labels.join(links, labels.airport == links.src)
                   .select(F.col("dst").alias("airport"), "label")
                   .groupBy("airport").agg(F.min("label").alias("_offer")))
        updated = _checkpointed(
            labels.join(offered, "airport", "left")
            .select("airport", F.least("label", F.coalesce("_offer", "label")).alias("label"),
                    (F.coalesce("_offer", "label") < F.col("label")).alias("_changed")))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("airport", F.col("label").alias("component"), "component_size"))


def hub_closures(flights: DataFrame) -> DataFrame:
    """Per airport, the ordered pairs without a direct route that it connects with
    one stop, and those of them that no other airport connects.

    One-stop links are built from distinct routes, so their number depends on the
    network and not on the flights.
    """
    counts = route_counts(flights)
    routes = route_weights(counts).select("src", "dst")
    inbound = routes.select(F.col("src").alias("a"), F.col("dst").alias("via"))
    outbound = routes.select(F.col("src").alias("via"), F.col("dst").alias("b"))
    direct = routes.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    links = (inbound.join(outbound, "via").where(F.col("a") != F.col("b"))
             .join(direct, ["a", "b"], "left_anti"))
    ways = F.count(F.lit(1)).over(Window.partitionBy("a", "b"))
    hubs = (links.withColumn("ways", ways).groupBy(F.col("via").alias("airport"))
            .agg(F.count(F.lit(1)).alias("connected_pairs"),
                 F.count_if(F.col("ways") == 1).alias("dependent_pairs")))
    return airports(counts).join(hubs, "airport", "left").na.fill(0)
