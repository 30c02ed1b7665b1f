"""Plain-text sources and sinks: raw line files and tab-separated reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions import plain_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file, folder or glob of text read as one row per line (``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``key<TAB>value`` text lines, numbers written in plain digits."""
    pair = df.select(F.col(key) if isinstance(key, str) else key, F.col(value) if isinstance(value, str) else value).toDF("key", "value")
    texts = [plain_number(name) if kind in ("double", "float") else F.col(name).cast("string") for name, kind in pair.dtypes]
    return pair.select(F.concat_ws("\t", *texts).alias("value"))


def write_key_values(df: DataFrame, path: str, key: str | Column, value: str | Column,
                     order_by: list[str] | None = None, single_file: bool = False) -> str:
    """Write ``key<TAB>value`` lines, no header, into a new folder.

    Fails if the folder exists.  ``order_by`` sorts the lines; with
    ``single_file`` a bounded report (a top-n list) is written as one file in
    that order.  Large results keep their partitions and are sorted within
    a range partitioning, so no task holds more than its share.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    key_value_lines(out, key, value).write.mode("errorifexists").text(path)
    return path


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back, split at the first tab only."""
    parts = F.split(F.col("value"), "\t", 2)
    return (spark.read.text(path)
            .select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")))
