"""Daily airport traffic from the line stream with event-time watermarks.

The event time of a line is its flight date.  Each day's counts are final
once the watermark (the latest flight date seen minus the lateness
allowance) passes the end of the day; lines for a closed day are dropped
rather than reopening it, and state for closed days is released.  Repeated
deliveries of a line within the allowance are counted once.  A flight dated
after the day its line landed cannot have flown; such lines are left out, as
one of them would otherwise close every day up to its date.  Days are counted
in UTC whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions import is_header
from flightlens.operators.ingest import HEADER_PREFIX, with_parsed
from flightlens.streaming.state import state_partitions

DAY_SECONDS = 86_400


def daily_traffic_watermarked(lines: DataFrame, allowance: str = "3 days",
                              header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Streaming ``airport, flight_date, movements`` per closed day (append mode)."""
    event_seconds = F.unix_date("flight_date").cast("long") * DAY_SECONDS
    flights = (with_parsed(lines.where(~is_header("line", header_prefix)))
               .select("src_file", "line_no", "landed_at", "flight_date", "origin", "dest")
               .where(event_seconds <= F.unix_seconds("landed_at"))
               .withColumn("event_time", F.timestamp_seconds(event_seconds))
               .withWatermark("event_time", allowance)
               .dropDuplicatesWithinWatermark(["src_file", "line_no"]))
    ends = F.array(F.col("origin"), F.col("dest"))
    day = F.floor(F.unix_seconds(F.col("window.start")) / DAY_SECONDS)
    return (flights.select("event_time", F.explode(ends).alias("airport"))
            .where(F.col("airport").isNotNull())
            .groupBy(F.window("event_time", "1 day"), "airport")
            .agg(F.count(F.lit(1)).alias("movements"))
            .select("airport", F.date_from_unix_date(day.cast("int")).alias("flight_date"),
                    "movements"))


def start_daily_traffic(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                        allowance: str = "3 days", available_now: bool = True) -> StreamingQuery:
    """Write closed days as Parquet files; progress and state live in the checkpoint."""
    writer = (daily_traffic_watermarked(lines, allowance).writeStream
              .outputMode("append").format("parquet")
              .option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(lines.sparkSession):
        return writer.start()
