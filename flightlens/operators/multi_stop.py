"""The earliest same-day arrival between two airports, by number of flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import shared_root

# A time of day written HHMM, 0000 to 2359.
TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]$"


def minute_of_day(hhmm: str) -> Column:
    """Minutes since midnight, or null where the text is no time of day."""
    hours, minutes = F.substring(hhmm, 1, 2).try_cast("int"), F.substring(hhmm, 3, 2).try_cast("int")
    return F.when(F.col(hhmm).rlike(TIME_PATTERN), hours * 60 + minutes)


def useful_hops(flights: DataFrame) -> DataFrame:
    """Departure and arrival minutes of each route and day, without flights that a later departure beats.

    Of what is left, the next departure arrives first.  ``after`` is the departure before it
    (-1 for the first): whoever is ready later than that, and by ``dep``, takes this flight.
    """
    hops = (flights.select("flight_date", "origin", "dest", minute_of_day("dep_time").alias("dep"),
                           minute_of_day("arr_time").alias("arr"))
            .where("flight_date is not null and arr > dep and origin <> dest")
            .groupBy("flight_date", "origin", "dest", "dep").agg(F.min("arr").alias("arr")))
    later = (Window.partitionBy("flight_date", "origin", "dest").orderBy(F.desc("dep"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return (hops.withColumn("_later", F.min("arr").over(later))
            .where(F.col("_later").isNull() | (F.col("arr") < F.col("_later"))).drop("_later")
            .withColumn("after", F.lead("dep", 1, -1).over(Window.partitionBy("flight_date", "origin", "dest").orderBy(F.desc("dep")))))


def earliest_arrivals(flights: DataFrame, most_legs: int = 4, change_minutes: int = 30) -> DataFrame:
    """Earliest arrival of each airport pair and day with one to ``most_legs`` flights.

    Reads ``flight_date``, ``origin``, ``dest``, ``dep_time`` and ``arr_time``; flights
    without two times of the same day are left out.  More flights are listed only if
    they arrive earlier than any fewer do.  Each round adds one flight to the arrivals
    that the last round improved: an arrival that fewer flights reach as early can
    only lead to trips that fewer flights make as well.  It is continued by one flight
    of each route, the next to leave.  Trips are compared as numbers, made of the arrival
    and the code of the last stop, as Spark sorts and spills all rows to find the
    smallest text or array; paths are looked up for the best trips only.
    """
    shared_root(flights.sparkSession)
    keys = ["flight_date", "origin", "dest"]
    hops = useful_hops(flights).checkpoint()
    rounds = [hops.groupBy(*keys).agg(F.min("arr").alias("arr")).withColumn("path", F.array("origin", "dest")).checkpoint()]
    onward = hops.select("flight_date", F.col("origin").alias("via"), F.col("dest").alias("to"), "after", "dep", F.col("arr").alias("then"))
    codes = (hops.select(F.col("origin").alias("via")).distinct()
             .withColumn("code", F.row_number().over(Window.orderBy("via")).cast("long")).checkpoint())
    ready = F.col("arr") + change_minutes
    for _ in range(most_legs - 1):
        reached = rounds[-1].withColumnRenamed("dest", "via").join(F.broadcast(codes), "via")
        trips = (reached.join(onward, ["flight_date", "via"])
                 .where((F.col("dep") >= ready) & (F.col("after") < ready) & (F.col("to") != F.col("origin")))
                 .groupBy("flight_date", "origin", F.col("to").alias("dest"))
                 .agg(F.min(F.shiftleft(F.col("then").cast("long"), 32) + F.col("code")).alias("_trip"))
                 .select(*keys, F.shiftright("_trip", 32).cast("int").alias("then"), F.col("_trip").bitwiseAND(F.lit((1 << 32) - 1)).alias("code")))
        known = reduce(DataFrame.unionByName, [r.select(*keys, "arr") for r in rounds]).groupBy(*keys).agg(F.min("arr").alias("best"))
        better = trips.join(known, keys, "left").where(F.col("best").isNull() | (F.col("then") < F.col("best")))
        rounds.append(better.join(reached.select("flight_date", "origin", "code", "path"), ["flight_date", "origin", "code"])
                      .select(*keys, F.col("then").alias("arr"), F.concat("path", F.array("dest")).alias("path"))
                      .checkpoint())
    arrivals = reduce(DataFrame.unionByName, rounds)
    text = F.concat(F.lpad((F.col("arr") / 60).cast("int").cast("string"), 2, "0"), F.lpad((F.col("arr") % 60).cast("string"), 2, "0"))
    return arrivals.select("origin", "dest", "flight_date", (F.size("path") - 1).alias("legs"), text.alias("arr_time"), "path")
