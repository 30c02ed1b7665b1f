"""What changed over time: routes, published figures and board rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions import nan_to_null
from flightlens.operators.dedupe import flights
from flightlens.plans.traffic import FLIGHTS_CTE
from flightlens.session import shared_root
from flightlens.sources.tables import read_flight_legs, read_table

CARRIER_ROUTE_ENTRY_EXIT_SQL = f"""WITH {FLIGHTS_CTE},
routes AS (
  SELECT carrier, origin, dest, min(flight_date) AS first, max(flight_date) AS last FROM flights
  WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
  GROUP BY 1, 2, 3),
changes AS (
  SELECT carrier, origin, dest, 'started' AS change, first AS flight_date FROM routes
  WHERE date_trunc('month', first) > (SELECT date_trunc('month', min(first)) FROM routes)
  UNION ALL
  SELECT carrier, origin, dest, 'stopped', last FROM routes
  WHERE date_trunc('month', last) < (SELECT date_trunc('month', max(last)) FROM routes))
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, carrier, origin, dest, change, flight_date
FROM changes"""


def carrier_route_entry_exit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that each carrier started or stopped serving, by month.

    The data may begin and end in mid-service, so starts in its first month and
    stops in its last one are left out.
    """
    shared_root(spark)
    routes = (flights(read_flight_legs(spark, base_dir)).dropna(subset=["carrier", "origin", "dest", "flight_date"])
              .groupBy("carrier", "origin", "dest")
              .agg(F.min("flight_date").alias("first"), F.max("flight_date").alias("last")).checkpoint())
    begin, end = routes.agg(F.trunc(F.min("first"), "month"), F.trunc(F.max("last"), "month")).first()
    changes = F.array(F.struct(F.lit("started").alias("change"), F.col("first").alias("flight_date")),
                      F.struct(F.lit("stopped").alias("change"), F.col("last").alias("flight_date")))
    month = F.trunc("flight_date", "month")
    return (routes.select("carrier", "origin", "dest", F.inline(changes))
            .where(F.when(F.col("change") == "started", month > F.lit(begin)).otherwise(month < F.lit(end)))
            .select(month.alias("month"), "carrier", "origin", "dest", "change", "flight_date"))


MONTHLY_ONTIME_RESTATEMENT_SQL = """WITH loads AS (
  SELECT DISTINCT leg_id, loaded_at, carrier, flight_date, dep_delay, arr_delay FROM flight_legs),
timed AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY leg_id ORDER BY loaded_at) AS replaced_at,
         date_trunc('month', flight_date) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS cut FROM loads),
rated AS (
  SELECT carrier, CAST(date_trunc('month', flight_date) AS DATE) AS month, replaced_at IS NULL AS final,
         loaded_at < cut AND (replaced_at IS NULL OR replaced_at >= cut) AS published,
         dep_delay = 0 AND arr_delay = 0 AS ontime
  FROM timed WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL
    AND arr_delay IS NOT NULL AND NOT isnan(dep_delay) AND NOT isnan(arr_delay)),
counted AS (
  SELECT carrier, month, count(*) FILTER (published) AS published_flights,
         count(*) FILTER (published AND ontime) AS published_ontime,
         count(*) FILTER (final) AS final_flights, count(*) FILTER (final AND ontime) AS final_ontime
  FROM rated WHERE final OR published GROUP BY 1, 2)
SELECT carrier, month, published_flights, published_ontime,
       published_ontime / nullif(published_flights, 0) AS published_rate,
       final_flights, final_ontime, final_ontime / nullif(final_flights, 0) AS final_rate
FROM counted"""


def monthly_ontime_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time figures by carrier and month as known on the 15th after it, and as known now."""
    legs = read_flight_legs(spark, base_dir).dropDuplicates(["leg_id", "loaded_at"])
    replaced = F.lead("loaded_at").over(Window.partitionBy("leg_id").orderBy("loaded_at"))
    month = F.trunc("flight_date", "month")
    rated = (legs.select("carrier", month.alias("month"), "loaded_at", replaced.alias("replaced_at"),
                         F.unix_date(F.date_add(F.add_months(month, 1), 14)).cast("long").alias("cut"),
                         nan_to_null("dep_delay").alias("dep_delay"), nan_to_null("arr_delay").alias("arr_delay"))
             .dropna(subset=["carrier", "month", "dep_delay", "arr_delay"]))
    seconds = F.col("cut") * 86_400
    final = F.col("replaced_at").isNull()
    published = (F.unix_micros("loaded_at") < seconds * 1_000_000) & (
        final | (F.unix_micros("replaced_at") >= seconds * 1_000_000))
    ontime = (F.col("dep_delay") == 0) & (F.col("arr_delay") == 0)
    counts = (rated.where(final | published).groupBy("carrier", "month")
              .agg(F.count_if(published).alias("published_flights"), F.count_if(published & ontime).alias("published_ontime"),
                   F.count_if(final).alias("final_flights"), F.count_if(final & ontime).alias("final_ontime")))

    def rate(view: str) -> Column:
        return F.try_divide(f"{view}_ontime", f"{view}_flights").alias(f"{view}_rate")

    return counts.select("carrier", "month", "published_flights", "published_ontime", rate("published"),
                         "final_flights", "final_ontime", rate("final"))


_STAYS = """WITH snapshots AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at,
         max(snapshot_at) OVER () AS last_at
  FROM (SELECT DISTINCT snapshot_at FROM origin_carrier_board_history)),
ranked AS (
  SELECT DISTINCT origin, carrier, rank, n, s.snapshot_at, next_at, last_at
  FROM origin_carrier_board_history h JOIN snapshots s ON h.snapshot_at = s.snapshot_at AND written_at = s.snapshot_at),
stays AS (SELECT *, n - row_number() OVER (PARTITION BY origin, carrier ORDER BY n) AS stay FROM ranked)
SELECT origin, carrier, min(snapshot_at) AS entered_at, arg_max(coalesce(next_at, TIMESTAMP '9999-01-01'), n) AS left_or_open,
       count(*) AS snapshots, min(rank) AS best_rank, max(last_at) AS last_at
FROM stays GROUP BY origin, carrier, stay"""
BOARD_HISTORY_SQL = f"""SELECT origin, carrier, entered_at, CASE WHEN year(left_or_open) < 9999 THEN left_or_open END AS left_at,
       snapshots, best_rank, CAST(date_diff('day', CAST(entered_at AS DATE),
         CAST(CASE WHEN year(left_or_open) < 9999 THEN left_or_open ELSE last_at END AS DATE)) AS INTEGER) AS days_ranked
FROM ({_STAYS})"""


def board_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each carrier stayed ranked at each origin, from all stored board snapshots."""
    history = read_table(spark, base_dir, "origin_carrier_board_history")
    # One row for each run of the board, so a single ordering is small.
    runs = Window.orderBy("snapshot_at")
    snapshots = history.select("snapshot_at").distinct().select(
        "snapshot_at", F.row_number().over(runs).alias("n"), F.lead("snapshot_at").over(runs).alias("next_at"),
        F.max("snapshot_at").over(runs.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_at"))
    ranked = (history.where("written_at = snapshot_at").dropDuplicates(["origin", "carrier", "snapshot_at"])
              .join(snapshots, "snapshot_at"))
    order = Window.partitionBy("origin", "carrier").orderBy("n")
    stays = (ranked.withColumn("stay", F.col("n") - F.row_number().over(order)).groupBy("origin", "carrier", "stay")
             .agg(F.min("snapshot_at").alias("entered_at"), F.max_by("next_at", "n").alias("left_at"),
                  F.count("*").alias("snapshots"), F.min("rank").alias("best_rank"), F.max("last_at").alias("last_at")))

    def day(moment: Column) -> Column:
        return F.floor(F.unix_seconds(moment) / 86_400)

    return stays.select("origin", "carrier", "entered_at", "left_at", "snapshots", "best_rank",
                        (day(F.coalesce("left_at", "last_at")) - day(F.col("entered_at"))).cast("int").alias("days_ranked"))
