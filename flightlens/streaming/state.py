"""How many partitions the state of a stream is kept in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, per_core: int = 2) -> Iterator[None]:
    """Streams started within keep their state in a few partitions for each core.

    Every batch commits every partition of the state, even those without news, so
    the many partitions that suit large shuffles slow small batches down.  A stream
    keeps the number of its first start; it is never more than shuffles have.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    few = min(int(before), per_core * spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, str(few))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
