"""Structured Streaming over landing raw on-time lines.

Deliveries land as files holding ``src_file, line_no, landed_at, line``
rows.  :class:`LineStreamJob` consumes them with a file stream in arrival
order and, in each micro-batch:

1. keeps the latest copy of each (src_file, line_no) in the batch, parses
   it and drops headers;
2. looks up the version of those keys already ingested (only in the hash
   buckets the batch touches) and keeps rows at least as new;
3. appends them to the typed table's log and malformed lines to the
   quarantine;
4. turns "new version minus replaced version" into signed deltas for the
   maintained counts, so a re-delivered line replaces its earlier copy and
   is never counted twice;
5. optionally re-ranks the on-time board and upserts it.

The streaming checkpoint records progress; all batch outputs are
overwritten by batch id, so a restart after a crash replays the unfinished
batch without loss or double counting.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightlens import schemas
from flightlens.functions import is_header
from flightlens.operators.dedupe import latest_per_key
from flightlens.operators.ingest import HEADER_PREFIX, PARSED_COLUMNS, with_parsed
from flightlens.operators.ranking import global_rank, top_n_per_group
from flightlens.sources.keyed import upsert
from flightlens.streaming.incremental import DeltaAggregate, KeyedLog, batch_ids, bucket_of, is_complete, side_by_side

log = logging.getLogger(__name__)

OUTPUTS = ("typed", "deliveries", "airport_traffic", "carrier_ontime", "route_delays",
           "origin_carrier_board")

TYPED_LOG = T.StructType([
    *schemas.PARSED_LINES.fields[:2],
    T.StructField("landed_at", T.TimestampType()),
    # A header can replace a flight of an earlier delivery, so headers are logged too.
    T.StructField("header", T.BooleanType()),
    *schemas.PARSED_LINES.fields[2:],
])

QUARANTINE = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

DELIVERY_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("is_header", T.IntegerType()),
    T.StructField("is_malformed", T.IntegerType()),
])

DELIVERY_COUNTS = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("header_lines", T.LongType()),
    T.StructField("malformed", T.LongType()),
])

AIRPORT_COUNTS = T.StructType([
    T.StructField("airport", T.StringType()),
    T.StructField("movements", T.LongType()),
])

CARRIER_COUNTS = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("ontime_flights", T.LongType()),
])

ROUTE_SUMS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flights", T.LongType()),
    T.StructField("delay_sum", T.DoubleType()),
])

ORIGIN_CARRIER_COUNTS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ontime_flights", T.LongType()),
])


def line_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing delivery files as a stream, oldest file first."""
    reader = (spark.readStream.schema(schemas.FLIGHT_LINES)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _held(rows: DataFrame) -> DataFrame:
    """``rows`` kept while a batch runs, in no more pieces than the cores can use.

    Each output starts a task for every piece, and a batch has far fewer rows than
    the number of shuffle partitions may be meant for.  They are computed at once, so
    that outputs written side by side all find them.
    """
    held = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism).persist()
    held.count()
    return held


def _buckets(rows: DataFrame) -> list[int]:
    """The log's hash buckets that hold the source files of ``rows``."""
    return [r[0] for r in rows.select(bucket_of("src_file")).distinct().collect()]


class LineStreamJob:
    """Incremental ingest and maintained results below ``work_dir``."""

    def __init__(self, work_dir: str, outputs: Iterable[str] = OUTPUTS,
                 header_prefix: str = HEADER_PREFIX, board_seed: DataFrame | None = None,
                 board_size: int = 10):
        self.work_dir = work_dir.rstrip("/")
        self.outputs = set(outputs)
        unknown = self.outputs - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        self.header_prefix = header_prefix
        self.board_seed = board_seed
        self.board_size = board_size
        w = self.work_dir
        self.typed = KeyedLog(f"{w}/typed_log", TYPED_LOG, ["src_file", "line_no"],
                              "landed_at", "src_file")
        self.quarantine = KeyedLog(f"{w}/quarantine", QUARANTINE, ["src_file", "line_no"],
                                   "landed_at", "src_file")
        self.delivery_lines = KeyedLog(f"{w}/delivery_lines", DELIVERY_LINES,
                                       ["src_file", "landed_at", "line_no"], "landed_at",
                                       "src_file")
        self.delivery_counts = DeltaAggregate(f"{w}/delivery_counts", DELIVERY_COUNTS,
                                              ["src_file", "landed_at"],
                                              ["lines", "header_lines", "malformed"])
        self.airport_counts = DeltaAggregate(f"{w}/airport_traffic", AIRPORT_COUNTS,
                                             ["airport"], ["movements"])
        self.carrier_counts = DeltaAggregate(f"{w}/carrier_ontime", CARRIER_COUNTS,
                                             ["carrier"], ["ontime_flights"])
        self.route_sums = DeltaAggregate(f"{w}/route_delays", ROUTE_SUMS,
                                         ["origin", "dest", "carrier"], ["flights", "delay_sum"])
        self.origin_carrier_counts = DeltaAggregate(
            f"{w}/origin_carrier_ontime", ORIGIN_CARRIER_COUNTS, ["origin", "carrier"],
            ["ontime_flights"])
        self.board_path = f"{w}/origin_carrier_board"

    # -- running -----------------------------------------------------------

    def start(self, lines: DataFrame, checkpoint_dir: str,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream; ``available_now`` processes what has landed and stops."""
        writer = (lines.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, lines: DataFrame, checkpoint_dir: str) -> None:
        """Process everything landed so far, then stop."""
        query = self.start(lines, checkpoint_dir, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # -- one micro-batch ---------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if "deliveries" in self.outputs:
                self._deliveries(batch, batch_id)
            needs_typed = self.outputs & {"typed", "airport_traffic", "carrier_ontime",
                                          "route_delays", "origin_carrier_board"}
            if needs_typed:
                self._typed(spark, batch, batch_id)
        finally:
            batch.unpersist()
        log.info("batch %s done", batch_id)

    def _deliveries(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        header = F.col("header")
        per_line = (with_parsed(batch.withColumn("header", is_header("line", self.header_prefix)))
                    .groupBy("src_file", "landed_at", "line_no")
                    .agg(F.max(header.cast("int")).alias("is_header"),
                         F.max((~header & F.col("malformed")).cast("int")).alias("is_malformed")))
        seen = None
        counted = self.delivery_counts.result(spark, before=batch_id)
        if counted is not None:
            # Only deliveries that were counted before have lines in the log; mostly there are none.
            continued = (batch.select("src_file", "landed_at").distinct()
                         .join(counted, ["src_file", "landed_at"], "left_semi"))
            buckets = _buckets(continued)
            if buckets:
                seen = self.delivery_lines.rows(spark, before=batch_id, buckets=buckets, only=continued)
        fresh = per_line if seen is None else per_line.join(
            seen.select("src_file", "landed_at", "line_no"),
            ["src_file", "landed_at", "line_no"], "left_anti")
        fresh = _held(fresh)
        try:
            deltas = (fresh.groupBy("src_file", "landed_at")
                      .agg(F.count(F.lit(1)).alias("lines"),
                           F.sum("is_header").alias("header_lines"),
                           F.sum("is_malformed").alias("malformed")))
            side_by_side(spark, lambda: self.delivery_lines.write(fresh, batch_id),
                         lambda: self.delivery_counts.apply(deltas, batch_id))
        finally:
            fresh.unpersist()

    def _typed(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        newest = (with_parsed(latest_per_key(batch, ["src_file", "line_no"], "landed_at"))
                  .select("src_file", "line_no", "landed_at", "line",
                          is_header("line", self.header_prefix).alias("header"), *PARSED_COLUMNS))
        prior = self.typed.current(spark, before=batch_id, buckets=_buckets(batch), only=batch)
        added = F.struct("header", *PARSED_COLUMNS, F.lit(1).alias("sign"))
        if prior is None:
            kept = newest
            versions = F.array(added)
        else:
            replaced = F.struct("header", *PARSED_COLUMNS, F.lit(-1).alias("sign"))
            kept = (newest.join(prior.select("src_file", "line_no", F.col("landed_at").alias("_prior_at"),
                                             replaced.alias("_replaced")),
                                ["src_file", "line_no"], "left")
                    .where(F.col("_prior_at").isNull()
                           | (F.col("landed_at") >= F.col("_prior_at"))))
            versions = F.when(F.col("_prior_at").isNull(), F.array(added)).otherwise(F.array(added, "_replaced"))
        # Each output reads the kept rows, so they are parsed and compared with the log once.
        kept = _held(kept)
        try:
            side_by_side(spark, lambda: self.typed.write(kept, batch_id),
                         lambda: self.quarantine.write(kept.where("malformed and not header"), batch_id),
                         lambda: self._apply_deltas(kept.select(F.inline(versions)).where("not header"), batch_id))
        finally:
            kept.unpersist()

    def _apply_deltas(self, signed: DataFrame, batch_id: int) -> None:
        if "airport_traffic" in self.outputs:
            ends = F.array(F.struct(F.col("origin").alias("airport"), "sign"),
                           F.struct(F.col("dest").alias("airport"), "sign"))
            deltas = (signed.select(F.inline(ends)).where(F.col("airport").isNotNull())
                      .groupBy("airport").agg(F.sum("sign").alias("movements")))
            self.airport_counts.apply(deltas, batch_id)
        on_time = ((F.col("dep_delay") == 0) & (F.col("arr_delay") == 0)
                   & F.col("carrier").isNotNull())
        if "carrier_ontime" in self.outputs:
            deltas = (signed.where(on_time).groupBy("carrier")
                      .agg(F.sum("sign").alias("ontime_flights")))
            self.carrier_counts.apply(deltas, batch_id)
        if "route_delays" in self.outputs:
            known = (F.col("origin").isNotNull() & F.col("dest").isNotNull()
                     & F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull())
            deltas = (signed.where(known).groupBy("origin", "dest", "carrier")
                      .agg(F.sum("sign").alias("flights"),
                           F.sum(F.col("sign") * F.col("arr_delay")).alias("delay_sum")))
            self.route_sums.apply(deltas, batch_id)
        if "origin_carrier_board" in self.outputs:
            departed = (F.col("origin").isNotNull() & F.col("carrier").isNotNull()
                        & (F.col("dep_delay") == 0))
            deltas = (signed.where(departed).groupBy("origin", "carrier")
                      .agg(F.sum("sign").alias("ontime_flights")))
            self.origin_carrier_counts.apply(deltas, batch_id)
            self._board(signed.sparkSession, batch_id)

    def _board(self, spark: SparkSession, batch_id: int) -> None:
        counts = self.origin_carrier_counts.result(spark).where(F.col("ontime_flights") > 0)
        ranked = top_n_per_group(counts, ["origin"], "ontime_flights", self.board_size,
                                 ["carrier"]).withColumn("rank", F.col("rank").cast("int"))
        earlier = [i for i in batch_ids(spark, self.board_path) if i < batch_id]
        if earlier:
            board = spark.read.schema(schemas.ORIGIN_CARRIER_BOARD).parquet(
                f"{self.board_path}/batch_id={earlier[-1]}")
        elif self.board_seed is not None:
            board = self.board_seed
        else:
            board = spark.createDataFrame([], schemas.ORIGIN_CARRIER_BOARD)
        merged = upsert(board, ranked, ["origin", "carrier"])
        merged.write.mode("overwrite").parquet(f"{self.board_path}/batch_id={batch_id}")

    # -- results -----------------------------------------------------------

    def typed_table(self, spark: SparkSession) -> DataFrame:
        current = self.typed.current(spark)
        if current is None:
            return spark.createDataFrame([], schemas.PARSED_LINES)
        return current.where("not header").select(*[f.name for f in schemas.PARSED_LINES.fields])

    def quarantined(self, spark: SparkSession) -> DataFrame:
        rows = self.quarantine.current(spark)
        return spark.createDataFrame([], QUARANTINE) if rows is None else rows

    def delivery_quality(self, spark: SparkSession) -> DataFrame:
        result = self.delivery_counts.result(spark)
        return spark.createDataFrame([], DELIVERY_COUNTS) if result is None else result

    def airport_traffic(self, spark: SparkSession) -> DataFrame:
        result = self.airport_counts.result(spark)
        if result is None:
            return spark.createDataFrame([], AIRPORT_COUNTS)
        return result.where(F.col("movements") > 0)

    def ontime_carriers(self, spark: SparkSession) -> DataFrame:
        result = self.carrier_counts.result(spark)
        if result is None:
            result = spark.createDataFrame([], CARRIER_COUNTS)
        counts = result.where(F.col("ontime_flights") > 0)
        ranked = global_rank(counts, "ontime_flights", ["carrier"])
        return ranked.select("carrier", "ontime_flights", F.col("rank").cast("int"))

    def route_delays(self, spark: SparkSession) -> DataFrame:
        result = self.route_sums.result(spark)
        if result is None:
            result = spark.createDataFrame([], ROUTE_SUMS)
        return (result.where(F.col("flights") > 0)
                .select("origin", "dest", "carrier", "flights",
                        (F.col("delay_sum") / F.col("flights")).alias("mean_arr_delay")))

    def board(self, spark: SparkSession) -> DataFrame:
        ids = [i for i in batch_ids(spark, self.board_path)
               if is_complete(spark, f"{self.board_path}/batch_id={i}")]
        if not ids:
            return self.board_seed if self.board_seed is not None else \
                spark.createDataFrame([], schemas.ORIGIN_CARRIER_BOARD)
        return spark.read.schema(schemas.ORIGIN_CARRIER_BOARD).parquet(
            f"{self.board_path}/batch_id={ids[-1]}")
