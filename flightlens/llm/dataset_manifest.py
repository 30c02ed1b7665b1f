"""A tree of digests over a dataset, with the proof that each document belongs to it.

Documents of one language form a tree, and the roots of the languages form another
one on top.  Consecutive nodes share a row that keeps each level of theirs as one
string of hex digests: a node's parent is the digest of a fixed stretch of that
string, and its siblings are what stands before and after it there.  The tops of
all rows form the next, much shorter table, until one node is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flightlens.llm.stages import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 8  # children of a node
DIGEST = 64  # characters of a digest
LEVELS = 3  # levels in one row
BLOCK = WIDTH ** LEVELS


def leaf_digest(*columns: Column | str) -> Column:
    """One digest for a row; lengths keep neighbouring fields apart, and null differs from empty."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def folded(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that follows from a leaf and its siblings, whatever the leaf is."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 in the given order, and count them.

    Rows are dealt out by ranges of (tree, order), so that a tree of any size is
    spread over many tasks; only row counts by task and tree are ever put in line.
    """
    dealt = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
             .withColumn("part", F.spark_partition_id()).withColumn("row_no", F.monotonically_increasing_id()))
    dealt = staged(dealt, "manifest-nodes")
    parts = dealt.groupBy(F.col("tree").alias("of"), F.col("part").alias("in")).agg(
        F.min("row_no").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("of")
    parts = (parts.withColumn("before", F.sum("rows").over(tree.orderBy("in")) - F.col("rows"))
             .withColumn("nodes", F.sum("rows").over(tree)))
    return (dealt.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
            .select("tree", (F.col("row_no") - F.col("first") + F.col("before")).alias("place"), "nodes", "digest", "row"))


def raised(level: str) -> Column:
    """The next level: one digest for each run of ``WIDTH`` digests."""
    run = WIDTH * DIGEST
    return F.expr(f"array_join(transform(sequence(0, (length({level}) - 1) div {run}),"
                  f" i -> sha2(substring({level}, i * {run} + 1, {run}), 256)), '')")


def rooted(nodes: DataFrame) -> DataFrame:
    """Rows of ``BLOCK`` nodes with their levels, the siblings ``above`` them and their tree's ``root``."""
    height = F.lit(0)
    for i in range(LEVELS):
        height = F.when(F.col("nodes") > WIDTH ** i, i + 1).otherwise(height)
    blocks = (nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"), "nodes")
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
              .withColumn("height", height).withColumn("level0", F.array_join("members.digest", "")))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("height") > i, raised(f"level{i}")).otherwise(F.col(f"level{i}")))
    blocks = staged(blocks, "manifest-blocks")
    top = F.col(f"level{LEVELS}")
    if blocks.where(F.col("nodes") > BLOCK).isEmpty():
        return blocks.withColumn("root", top).withColumn("above", F.expr("array_repeat(struct('' as before, '' as after), 0)"))
    parents = blocks.select("tree", F.col("block").alias("place"), F.expr(f"(nodes - 1) div {BLOCK} + 1").alias("nodes"),
                            top.alias("digest"), F.struct("block").alias("row"))
    upper = with_siblings(rooted(parents)).select(
        F.col("tree").alias("of"), F.col("row.block").alias("at"), F.col("siblings").alias("above"), "root")
    return blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def with_siblings(blocks: DataFrame) -> DataFrame:
    """One row for each node: its tree, root, ``row`` and ``siblings`` from the bottom up."""
    segments = []
    for i in range(LEVELS):
        node = f"(i div {WIDTH ** i})"
        segments.append(f"struct(substring(level{i}, ({node} - {node} % {WIDTH}) * {DIGEST} + 1, {node} % {WIDTH} * {DIGEST}) as before,"
                        f" substring(level{i}, ({node} + 1) * {DIGEST} + 1, ({WIDTH - 1} - {node} % {WIDTH}) * {DIGEST}) as after)")
    return blocks.select("tree", "root", F.expr(
        "inline(transform(members, (member, i) -> struct(member.row as row,"
        f" concat(slice(array({', '.join(segments)}), 1, height), above) as siblings)))"))


def dataset_manifest(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Digests of every document and of the dataset, and each document's siblings up to the root.

    Reads ``FIELDS``; any of them may be null.  Returns the columns ``keep`` and
    ``leaf``, ``subroot`` (of the document's language), ``root`` and ``siblings``,
    an array of (before, after) from the bottom up.  ``folded(leaf, siblings)``
    gives ``root`` again if the document is unchanged.  Documents of a language
    stand in the order of ``doc_id``, then of their digest, so the order of rows in
    the table does not matter; repeated rows count as often as they occur, and null
    is a language of its own, the first.  An empty table has no rows here.
    """
    leaves = documents.select(F.col("lang").alias("tree"), "doc_id", leaf_digest(*FIELDS).alias("digest"),
                              F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"))
    languages = rooted(placed(leaves.withColumn("row", F.struct("digest", "row")), "doc_id", "digest"))
    subroots = languages.where("block = 0").select(
        F.lit(0).alias("tree"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    upper = with_siblings(rooted(placed(subroots, "row"))).select(
        F.col("row.tree").alias("of"), F.col("siblings").alias("last"), F.col("root").alias("dataset"))
    found = with_siblings(languages.join(upper, F.col("tree").eqNullSafe(F.col("of")))
                          .withColumn("above", F.concat("above", "last")).withColumn("root", F.struct("root", "dataset")))
    return found.select("row.row.*", F.col("row.digest").alias("leaf"), F.col("root.root").alias("subroot"),
                        F.col("root.dataset").alias("root"), "siblings")
