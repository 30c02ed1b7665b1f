"""Building blocks for exactly-once incremental maintenance in foreachBatch.

Structured Streaming records a micro-batch as done only after the batch
function returns, and replays an unfinished batch with the same id after a
restart.  Everything written here is therefore keyed by the batch id and
fully overwritten on replay, which makes every batch idempotent:

* :class:`KeyedLog` - an append-only log of keyed rows, read as "latest
  row per key".  It has one folder per batch, sorted by a hash bucket of a
  routing column, so a batch reads only the buckets it touches, and joins
  only rows that share a routing value with it.
* :class:`DeltaAggregate` - sums of measures per key, maintained by adding
  each batch's signed deltas to the previous snapshot.  The snapshot size
  is bounded by the number of keys, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from flightlens.operators.dedupe import latest_per_key

BUCKETS = 64


def bucket_of(col: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids present below ``path`` as ``batch_id=N`` folders (a listing, no data read)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes of one batch at the same time; fails if any of them fails.

    A small write is mostly planning and committing, during which the cores are idle.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in running:
        write.result()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed write (its success marker)."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


class KeyedLog:
    """Append-only keyed rows, one folder per batch, read as latest per key."""

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], order_col: str,
                 route_col: str, buckets: int = BUCKETS):
        self.path = path.rstrip("/")
        self.schema = T.StructType([*schema.fields,
                                    T.StructField("file_bucket", T.IntegerType()),
                                    T.StructField("batch_id", T.IntegerType())])
        self.keys = list(keys)
        self.order_col = order_col
        self.route_col = route_col
        self.buckets = buckets

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the batch.

        Buckets are told apart by the files' column statistics.  Folders of their
        own would give many small files, and their listing would grow with each batch.
        """
        columns = [f.name for f in self.schema.fields if f.name not in ("file_bucket", "batch_id")]
        (rows.select(*columns)
         .withColumn("file_bucket", bucket_of(self.route_col, self.buckets))
         .repartition("file_bucket").sortWithinPartitions("file_bucket")
         .write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}"))

    def rows(self, spark: SparkSession, before: int | None = None,
             buckets: Sequence[int] | None = None,
             only: DataFrame | None = None) -> DataFrame | None:
        """All logged rows of completed batches (below ``before``), or None.

        ``only`` (a frame holding the routing column) narrows them to its routing
        values, which are sent to every task: the log itself is not shuffled for it.
        """
        ids = [i for i in batch_ids(spark, self.path)
               if (before is None or i < before)
               and is_complete(spark, f"{self.path}/batch_id={i}")]
        if not ids:
            return None
        df = (spark.read.schema(self.schema).option("basePath", self.path)
              .parquet(*[f"{self.path}/batch_id={i}" for i in ids]))
        if buckets is not None:
            df = df.where(F.col("file_bucket").isin(list(buckets)))
        if only is not None:
            df = df.join(F.broadcast(only.select(self.route_col).distinct()), self.route_col, "left_semi")
        return df

    def current(self, spark: SparkSession, before: int | None = None,
                buckets: Sequence[int] | None = None,
                only: DataFrame | None = None) -> DataFrame | None:
        """Latest row per key, of the rows that :meth:`rows` gives; ties on the order
        column go to the later batch."""
        df = self.rows(spark, before, buckets, only)
        if df is None:
            return None
        ordered = df.withColumn("_order", F.struct(self.order_col, "batch_id"))
        return latest_per_key(ordered, self.keys, "_order").drop("_order")


class DeltaAggregate:
    """Per-key sums kept as one snapshot per batch: previous snapshot + deltas."""

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str],
                 measures: Sequence[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.measures = list(measures)

    def _snapshot_ids(self, spark: SparkSession) -> list[int]:
        return [i for i in batch_ids(spark, self.path)
                if is_complete(spark, f"{self.path}/batch_id={i}")]

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        """Add signed ``deltas`` (keys + measures) and write the batch's snapshot."""
        spark = deltas.sparkSession
        earlier = [i for i in self._snapshot_ids(spark) if i < batch_id]
        merged = deltas.select(*self.keys, *self.measures)
        if earlier:
            previous = spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={earlier[-1]}")
            merged = previous.select(*self.keys, *self.measures).unionByName(merged)
        totals = (merged.groupBy(*self.keys)
                  .agg(*[F.sum(m).alias(m) for m in self.measures])
                  .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))
        totals.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def result(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The sums after the last completed batch (below ``before``), or None."""
        ids = [i for i in self._snapshot_ids(spark) if before is None or i < before]
        if not ids:
            return None
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={ids[-1]}")
