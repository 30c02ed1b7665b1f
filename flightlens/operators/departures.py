"""How departures follow each other: what went before a flight, and when an airport is busiest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import dep_hour


def previous_departures(flights: DataFrame) -> DataFrame:
    """Each flight with its carrier's last earlier departure from the same airport.

    Only departures whose delay is known count as previous ones, and of several at
    the same moment the most delayed.  Rows are grouped by carrier, airport and day,
    so that no airport's whole history meets in one task; the last departure of each
    day is then handed on to the days that follow.
    """
    usable = flights.where(F.col("carrier").isNotNull() & F.col("origin").isNotNull()
                           & F.col("flight_date").isNotNull() & dep_hour().isNotNull())
    known = F.when(F.col("dep_delay").isNotNull(), F.struct("flight_date", "dep_time", "dep_delay"))
    keys = ["carrier", "origin", "flight_date"]
    earlier_today = (Window.partitionBy(*keys).orderBy(F.col("dep_time").cast("int"))
                     .rangeBetween(Window.unboundedPreceding, -1))
    earlier_days = (Window.partitionBy("carrier", "origin").orderBy("flight_date")
                    .rowsBetween(Window.unboundedPreceding, -1))
    days = (usable.groupBy(*keys).agg(F.max(known).alias("_last"))
            .select(*keys, F.max("_last").over(earlier_days).alias("_before")))
    previous = F.coalesce("_today", "_before")
    return (usable.withColumn("_today", F.max(known).over(earlier_today)).join(days, keys, "left")
            .select("leg_id", "dep_delay", previous["flight_date"].alias("prev_date"),
                    previous["dep_time"].alias("prev_time"), previous["dep_delay"].alias("prev_delay")))


def busiest_hours(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Per airport and day, the ``minutes`` with the most scheduled departures.

    Counted by minute before anything is put in order, so a window holds at most a
    day's minutes.  The busiest stretch can always begin with a flight; of several,
    the earliest is given.
    """
    minute = dep_hour() * 60 + F.substring("dep_time", 3, 2).cast("int")
    usable = flights.where(F.col("origin").isNotNull() & F.col("flight_date").isNotNull()
                           & dep_hour().isNotNull() & (F.substring("dep_time", 3, 2) < "60"))
    counts = (usable.groupBy(F.col("origin").alias("airport"), "flight_date", "dep_time", minute.alias("_minute"))
              .agg(F.count(F.lit(1)).alias("_flights")))
    ahead = Window.partitionBy("airport", "flight_date").orderBy("_minute").rangeBetween(0, minutes - 1)
    best = F.min(F.struct(-F.col("_ahead"), "_minute", "dep_time"))
    return (counts.withColumn("_ahead", F.sum("_flights").over(ahead))
            .groupBy("airport", "flight_date").agg(best.alias("_best"), F.max("_ahead").alias("departures"))
            .select("airport", "flight_date", F.col("_best.dep_time").alias("start_time"), "departures"))
