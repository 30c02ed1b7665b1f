"""Deterministic rankings: top n overall, top n per group, tie collapsing.

Every ranking orders by a metric and breaks ties by item columns in
ascending code-point order, so results never depend on partitioning or
arrival order and ranks are distinct.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, descending: bool, tiebreak: Sequence[str]) -> list[Column]:
    first = F.col(metric).desc() if descending else F.col(metric).asc()
    return [first, *[F.col(c).asc() for c in tiebreak]]


def top_n(df: DataFrame, metric: str, n: int, tiebreak: Sequence[str],
          descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows by metric, numbered 1..n in ``rank_col``.

    ``orderBy().limit()`` plans as a two-phase top-k (each task keeps its n
    best, one task merges them), so only ``n`` rows per task move.  The
    numbering window then runs over at most ``n`` rows.
    """
    order = _order(metric, descending, tiebreak)
    best = df.orderBy(*order).limit(n)
    return (best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
                .orderBy(rank_col))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], metric: str, n: int,
                    tiebreak: Sequence[str], descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows by metric within each group, ranked 1..n.

    A ``row_number() <= n`` filter lets Spark insert a group limit before the
    shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_order(metric, descending, tiebreak))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def collapse_ties(df: DataFrame, group_cols: Sequence[str], metric: str,
                  item: str) -> DataFrame:
    """Keep one row per distinct metric value within each group.

    The survivor is the greatest item in code-point order.  This is the
    "one item per count" view of a ranking keyed by its metric.
    """
    return (df.groupBy(*group_cols, metric)
              .agg(F.max(item).alias(item))
              .select(*group_cols, item, metric))


def rank_offsets(df: DataFrame, metric: str, descending: bool = True,
                 weight: Column | None = None) -> DataFrame:
    """Histogram of a ranking metric with the items placed before each value.

    Returns one row per distinct metric value with ``_items`` (rows holding
    it, or the summed ``weight``), ``_before`` (items with a better value)
    and ``_all`` (items overall).  The global windows run over distinct
    metric values, not rows: for counts that sum to T there are at most
    about sqrt(2T) of them, so no task ever holds the whole input.
    """
    items = F.count(F.lit(1)) if weight is None else F.sum(weight)
    hist = df.groupBy(metric).agg(items.cast("long").alias("_items"))
    order = F.col(metric).desc() if descending else F.col(metric).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (hist.withColumn("_before", F.coalesce(F.sum("_items").over(before), F.lit(0)))
                .withColumn("_all", F.sum("_items").over(Window.partitionBy())))


def global_rank(df: DataFrame, metric: str, tiebreak: Sequence[str],
                descending: bool = True, rank_col: str = "rank",
                keep_total: str | None = None) -> DataFrame:
    """Number every row 1, 2, ... by metric, ties by ``tiebreak`` ascending.

    Equal to ``row_number()`` over a global ordering, but distributed: the
    offset of each metric value comes from :func:`rank_offsets`, and rows
    are numbered within their tie group only.  ``keep_total`` names a column
    that receives the total number of rows.
    """
    offsets = rank_offsets(df, metric, descending).select(metric, "_before", "_all")
    within = Window.partitionBy(metric).orderBy(*[F.col(c).asc() for c in tiebreak])
    ranked = (df.join(offsets, metric)
                .withColumn(rank_col, (F.col("_before") + F.row_number().over(within)).cast("long")))
    if keep_total:
        ranked = ranked.withColumnRenamed("_all", keep_total)
    return ranked.drop("_before", "_all")


def fraction_cut(total_col: str, top_fraction: float) -> Column:
    """``floor(total * top_fraction)`` in exact integer arithmetic.

    The fraction counts as the decimal number that it is written as, so 0.2 cuts
    15 items at 3 and never at 2 through binary rounding.
    """
    frac = Fraction(str(top_fraction))
    return F.expr(f"CAST(CAST(`{total_col}` AS DECIMAL(19, 0)) * CAST({frac.numerator} AS DECIMAL(18, 0))"
                  f" div CAST({frac.denominator} AS DECIMAL(38, 0)) AS BIGINT)")
