"""Bursts of deliveries: how often a file was sent again before things calmed down.

The event time is the moment when a delivery landed.  A burst ends when nothing of the
file lands for ``gap``; it is written once the watermark has passed its end, and its
state is released then.  Bursts that may still go on when the stream stops are kept in
the checkpoint for the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.streaming.state import state_partitions


def delivery_sessions(lines: DataFrame, gap: str = "7 days", allowance: str = "1 day") -> DataFrame:
    """``src_file``, first and last landing, deliveries and lines of each burst.

    Works on a stream, where rows come as bursts end, and on a table, where all are
    there at once.  The state of a burst holds its landing times, not its lines.
    """
    if lines.isStreaming:
        lines = lines.withWatermark("landed_at", allowance)
    return (lines.groupBy(F.session_window("landed_at", gap), "src_file")
            .agg(F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
                 F.size(F.collect_set("landed_at")).cast("long").alias("deliveries"), F.count(F.lit(1)).alias("lines"))
            .drop("session_window"))


def start_delivery_sessions(lines: DataFrame, output_dir: str, checkpoint_dir: str, gap: str = "7 days",
                            allowance: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Write ended bursts as Parquet files; progress and open bursts live in the checkpoint."""
    writer = (delivery_sessions(lines, gap, allowance).writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    with state_partitions(lines.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()
