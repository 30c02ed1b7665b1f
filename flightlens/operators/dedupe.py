"""Keep the latest copy of each record.

Loads and deliveries repeat records: a load may append a row twice, and a
later load may deliver the same record again.  Analytics count each record
once, using its latest copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import nan_to_null

DELAY_COLUMNS = ("dep_delay", "leg_delay", "arr_delay")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   newest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, or the
    smallest with ``newest=False``.

    Rows tied on key and order column must be copies of each other, so the
    survivor among them does not matter.  The plan is one shuffle on the key;
    Catalyst prunes columns not used downstream before that shuffle, so a
    query that needs three columns moves three columns.
    """
    order = F.col(order_col).desc() if newest else F.col(order_col).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_copy", F.row_number().over(w))
              .where(F.col("_copy") == 1)
              .drop("_copy"))


def latest_legs(legs: DataFrame) -> DataFrame:
    """flight_legs with one row per leg_id, the one with the latest loaded_at.

    All columns are kept unchanged, NaN included.
    """
    return latest_per_key(legs, ["leg_id"], "loaded_at")


def latest_whole_legs(legs: DataFrame) -> DataFrame:
    """The rows of :func:`latest_legs`, for use of all their columns.

    Most legs were loaded once.  Their ids alone are counted, and only rows of
    repeated ids are compared, so no task sorts its whole input with every column.
    """
    repeated = (legs.groupBy(F.col("leg_id").alias("_id")).agg(F.count(F.lit(1)).alias("_loads"))
                .where(F.col("_loads") > 1).select("_id"))
    same = F.col("leg_id").eqNullSafe(F.col("_id"))
    return legs.join(repeated, same, "left_anti").unionByName(latest_legs(legs.join(repeated, same, "left_semi")))


def flights(legs: DataFrame) -> DataFrame:
    """The analytic view of flight legs: latest copy, NaN delays as NULL."""
    latest = latest_legs(legs)
    return latest.withColumns({c: nan_to_null(c) for c in DELAY_COLUMNS})
