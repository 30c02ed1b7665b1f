"""Tables that cut a long plan, and groups of connected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightlens.session import new_output_path


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` below the shared checkpoint folder and read it back.

    What follows starts from files that every executor can read, so a lost
    executor repeats only its own tasks.
    """
    path = new_output_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (a, b) with the smallest node that it reaches.

    Returns (node, component) for every node with an edge to another one.
    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest of them.  Each step is an
    aggregation and a join, so no node's neighbours are ever gathered in a row.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(edges.distinct(), "edges")
    before = None
    while before != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("least").alias("b"))
        edges = staged(edges.distinct(), "edges")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
