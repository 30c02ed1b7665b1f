"""Keyed result tables kept as immutable Parquet snapshots.

An upsert replaces rows by key, inserts new keys and keeps every other row:
nothing is deleted.  Each merge is written as a new snapshot folder and
never over the snapshot being read, so a failed run leaves the previous
board intact and readers always see a complete board.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """``df`` unchanged, but any job that consumes it fails on a repeated key.

    The check is part of the plan: rows are counted per key in a window,
    which also hash-partitions them by key for the merge that follows, so
    the check costs no extra shuffle.
    """
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.lit(f"repeated key ({', '.join(keys)}) in {what}")
    return (df.withColumn("_key_rows", per_key)
              .where(F.assert_true(F.col("_key_rows") == 1, message).isNull())
              .drop("_key_rows"))


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str],
           written_at: str | None = "written_at") -> DataFrame:
    """``updates`` plus the ``existing`` rows whose key is not among them.

    ``updates`` must hold each key once; a repeat fails the job.  When
    ``written_at`` is given, update rows receive the run's timestamp in it.
    Columns follow ``existing``.

    Both tables meet in one shuffle by key, so the updates are computed once.
    They are sorted by a hash of the key before the key itself: long text keys that
    start alike are slow to compare.  A null in a key equals nothing: such existing
    rows stay.
    """
    if written_at:
        updates = updates.withColumn(written_at, F.current_timestamp())
    columns = existing.columns
    both = (updates.select(*columns, F.lit(True).alias("_new"))
            .unionByName(existing.select(*columns, F.lit(False).alias("_new"))))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    message = F.lit(f"repeated key ({', '.join(keys)}) in the new rows")
    same_key = Window.partitionBy("_hash", *keys)
    return (both.withColumn("_hash", F.xxhash64(*keys))
            .withColumn("_updates", F.count_if("_new").over(same_key))
            .where(F.assert_true(F.col("_updates") <= 1, message).isNull())
            .where(F.col("_new") | (F.col("_updates") == 0) | no_key)
            .select(*columns))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a board snapshot into a new folder and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_keyed(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Write a keyed table into a new folder, failing on a repeated key."""
    return write_snapshot(require_unique_keys(df, keys, "the table"), path)


def upsert_snapshot(existing: DataFrame, updates: DataFrame, keys: Sequence[str],
                    path: str, written_at: str | None = "written_at") -> DataFrame:
    """Merge ``updates`` into ``existing`` by key and write a new snapshot."""
    return write_snapshot(upsert(existing, updates, keys, written_at), path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
