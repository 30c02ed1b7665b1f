"""Groups of airports with more traffic among them than their sizes alone would bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.network import airports, route_counts, route_weights
from flightlens.session import new_output_path


def _written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` below the shared folder and read it back.

    Spark knows the size of files, unlike that of a checkpoint, and so broadcasts what is small.
    """
    path = new_output_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def communities(flights: DataFrame) -> DataFrame:
    """Group airports so that the modularity of the route network rises with every step.

    Every airport starts alone.  In each round all groups look for the neighbour with
    which a merger gains most for the sizes of the two, and those that choose each other
    merge; it ends when no merger gains anything.  Mergers of one round don't share a
    group, so their gains add up.  Measured against sizes, a hub is not everyone's first
    choice, so many groups merge in a round.  Flights count in both directions; routes
    from an airport to itself do not count.  Equal choices are settled by code.

    Returns ``airport``, ``community`` (its smallest code), ``community_size`` and
    ``inside_share``, the part of the airport's flights that stay within the group, null
    for airports without routes.
    """
    counts = route_counts(flights)
    routes = route_weights(counts)
    links = _written(
        routes.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight")
        .unionByName(routes.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight"))
        .groupBy("a", "b").agg(F.sum("weight").cast("decimal(19,0)").alias("weight")), "links")
    between, total = links, links.agg(F.sum("weight").cast("decimal(19,0)")).first()[0]
    members = _written(airports(counts).select("airport", F.col("airport").alias("community")), "members")
    while True:
        ends = links.groupBy("a").agg(F.sum("weight").cast("decimal(19,0)").alias("ends"))
        gain = F.lit(total).cast("decimal(19,0)") * F.col("weight") - F.col("ends") * F.col("other_ends")
        sizes = F.sqrt(F.col("ends").cast("double") * F.col("other_ends").cast("double"))
        choices = (links.where("a <> b").join(ends, "a").join(ends.toDF("b", "other_ends"), "b").where(gain > 0)
                   .groupBy("a").agg(F.min(F.struct((-gain.cast("double") / sizes).alias("loss"), F.least("a", "b").alias("low"),
                                                    F.greatest("a", "b").alias("high"))).alias("best")))
        mergers = _written(choices.groupBy("best.low", "best.high").count().where("count = 2").select("low", "high"), "mergers")
        if mergers.isEmpty():
            break

        def merged(table: DataFrame, column: str) -> DataFrame:
            return (table.join(mergers, F.col(column) == F.col("high"), "left")
                    .withColumn(column, F.coalesce("low", column)).drop("low", "high"))

        links = _written(merged(merged(links, "a"), "b").groupBy("a", "b")
                         .agg(F.sum("weight").cast("decimal(19,0)").alias("weight")), "links")
        members = _written(merged(members, "community"), "members")

    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    inside = (between.join(members.toDF("a", "community"), "a").join(members.toDF("b", "other"), "b")
              .groupBy(F.col("a").alias("airport"))
              .agg((F.sum(F.when(F.col("community") == F.col("other"), F.col("weight")).otherwise(0)).cast("double")
                    / F.sum("weight").cast("double")).alias("inside_share")))
    return (members.join(sizes, "community").join(inside, "airport", "left")
            .select("airport", "community", "community_size", "inside_share"))
