"""Batch jobs from raw lines to reports and keyed boards.

Each job ingests the landed lines (latest delivery of each line, headers
dropped, parsed by position), computes one question and writes its output
into a new folder below the session's shared folder.  The nightly run
ingests once, writes the typed table, and derives all seven outputs from it.

Every job logs the counts it must report (lines read, repeats, headers,
malformed, flights missing the fields a question needs) and also writes
them next to its output as a one-row JSON table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import schemas
from flightlens.functions import is_header
from flightlens.operators import itineraries, punctuality, quality, traffic
from flightlens.operators.ingest import (
    HEADER_PREFIX,
    PARSED_COLUMNS,
    flagged_latest_lines,
    parse_flight_lines,
    quote_aware_flights,
)
from flightlens.plans.lines import INGEST_CTE, PARSED_SELECT_SQL
from flightlens.plans.traffic import MOVEMENTS_BODY, concentration_ctes
from flightlens.session import new_output_path
from flightlens.sources.keyed import upsert_snapshot
from flightlens.sources.tables import read_board, read_flight_lines
from flightlens.sources.text import read_lines, write_key_values

log = logging.getLogger(__name__)


INGEST_COLUMNS = ["src_file", "line_no", *PARSED_COLUMNS]

# Rows as an ingest writes them: flights with their kind, and the raw text of malformed lines.
INGESTED = T.StructType([*schemas.PARSED_LINES, *schemas.FLIGHT_LINES[2:],
                         T.StructField("kind", T.StringType())])


@dataclass
class IngestResult:
    flights_path: str
    quarantine_path: str
    counts: dict[str, int] = field(default_factory=dict)


def _write_counts(spark: SparkSession, counts: DataFrame, path: str) -> dict[str, int]:
    """Write a one-row counts table as JSON and return it as a dict."""
    counts.coalesce(1).write.mode("errorifexists").json(path)
    row = spark.read.json(path).first()
    return {} if row is None else {k: int(v) for k, v in row.asDict().items()}


def ingest_lines(lines: DataFrame, out_dir: str,
                 header_prefix: str = HEADER_PREFIX) -> IngestResult:
    """Ingest raw lines into a typed flight table plus a quarantine table.

    Writes ``flights`` (one row per (src_file, line_no), latest delivery),
    ``quarantine`` (malformed lines with their raw text) and ``counts`` (lines
    read, repeats dropped, headers dropped, malformed).  The typed rows are
    written once, with headers and malformed lines in partitions of their own:
    ``read_ingested`` passes over the headers, and the quarantine table is cut
    from the malformed ones.
    """
    spark = lines.sparkSession
    flights_path = f"{out_dir}/flights"
    quarantine_path = f"{out_dir}/quarantine"
    kind = F.when(F.col("is_header"), "header").when(F.col("malformed"), "malformed").otherwise("flight")
    (flagged_latest_lines(lines, header_prefix)
     .select("src_file", "line_no", *PARSED_COLUMNS, F.when(F.col("line").isNotNull(), F.col("landed_at")).alias("landed_at"),
             "line", kind.alias("kind"))
     .write.mode("errorifexists").partitionBy("kind").parquet(flights_path))
    latest = spark.read.schema(INGESTED).parquet(flights_path)
    latest.where("kind = 'malformed'").select("src_file", "line_no", "landed_at", "line") \
        .write.mode("errorifexists").parquet(quarantine_path)
    # A row count of the raw input needs no data pages when it is Parquet.
    read = lines.count()
    counts = latest.agg(
        F.lit(read).cast("long").alias("lines_read"),
        (F.lit(read) - F.count(F.lit(1))).cast("long").alias("repeats_dropped"),
        F.count_if(F.col("kind") == "header").alias("headers_dropped"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"))
    result = _write_counts(spark, counts, f"{out_dir}/counts")
    log.info("ingested %s: %s", out_dir, result)
    return IngestResult(flights_path, quarantine_path, result)


def read_ingested(spark: SparkSession, result: IngestResult) -> DataFrame:
    """The typed flights of an ingest, without headers."""
    return spark.read.schema(INGESTED).parquet(result.flights_path).where("kind <> 'header'").select(*INGEST_COLUMNS)


def _missing_count(flights: DataFrame, cond: Column, name: str, out_dir: str) -> dict[str, int]:
    counts = flights.agg(F.count_if(cond).alias(name))
    return _write_counts(flights.sparkSession, counts, f"{out_dir}/{name}")


def _missing(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    result = ingest_lines(read_flight_lines(spark, base_dir), f"{out_dir}/ingest")
    return read_ingested(spark, result)


# Reference SQL over the ingested lines, exposed as a ``flights`` CTE.
_LINE_FLIGHTS_CTE = INGEST_CTE + ",\nflights AS (SELECT * FROM ingested)"

FLIGHT_LINES_INGEST_SQL = f"""WITH {INGEST_CTE}
SELECT src_file, line_no, flight_date, carrier, origin, dest, dep_time, dep_delay,
       leg_delay, arr_delay, malformed FROM ingested"""


def flight_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the landed lines into the typed flight table, quarantining
    malformed lines and reporting counts; returns the typed table."""
    out_dir = new_output_path(spark, "flight_lines_ingest")
    return _ingest(spark, base_dir, out_dir).select(*INGEST_COLUMNS)


# A field is a run of characters that are no comma, or stand inside double quotes.
QUOTED_COMMA_REPAIR_SQL = f"""WITH {INGEST_CTE}
SELECT src_file, line_no, {PARSED_SELECT_SQL} FROM (
  SELECT l.src_file, l.line_no, len(l.parts) AS pieces,
         regexp_extract_all(',' || l.line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1) AS parts
  FROM latest l SEMI JOIN ingested i ON l.src_file = i.src_file AND l.line_no = i.line_no)
WHERE len(parts) < pieces"""


def quoted_comma_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed flight table with commas inside quoted names kept as text;
    returns the rows that this changed the fields of."""
    path = new_output_path(spark, "quoted_comma_repair") + "/flights"
    quote_aware_flights(read_flight_lines(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).where("repaired").select(*INGEST_COLUMNS)


# Reports -------------------------------------------------------------------

def text_folder_top_airports(spark: SparkSession, input_dir: str, output_dir: str,
                             n: int = 1000) -> DataFrame:
    """Report the ``n`` busiest airports of a folder of plain text lines.

    Writes ``airport<TAB>movements`` lines, rank 1 first, into ``output_dir``, which
    must not exist.  Text lines have no delivery, so each one counts.
    """
    top = traffic.top_airports(parse_flight_lines(read_lines(spark, input_dir)), n=n)
    write_key_values(top, output_dir, "airport", "movements", order_by=["rank"], single_file=True)
    return top


def airport_traffic_report(flights: DataFrame, out_dir: str, n: int = 1000) -> DataFrame:
    """Write ``airport<TAB>movements`` for the ``n`` busiest airports, rank 1 first."""
    top = traffic.top_airports(flights, n=n)
    write_key_values(top, f"{out_dir}/report", "airport", "movements",
                     order_by=["rank"], single_file=True)
    counts = _missing_count(flights, _missing("origin", "dest"), "missing_origin_or_dest",
                            out_dir)
    log.info("airport traffic report %s: %s", out_dir, counts)
    return top


def concentration_report(flights: DataFrame, out_dir: str,
                         top_fraction: float = 0.2) -> DataFrame:
    """Write the six ``label<TAB>value`` lines of traffic concentration."""
    summary = traffic.traffic_concentration(flights, top_fraction)
    report = traffic.concentration_report(summary)
    order = F.array_position(F.array(*[F.lit(x) for x in traffic.CONCENTRATION_LABELS]),
                             F.col("label"))
    ordered = report.withColumn("_order", order)
    write_key_values(ordered, f"{out_dir}/report", "label", "value",
                     order_by=["_order"], single_file=True)
    counts = _missing_count(flights, _missing("origin", "dest"), "missing_origin_or_dest",
                            out_dir)
    log.info("concentration report %s: %s", out_dir, counts)
    return report


def ontime_carriers_report(flights: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Write ``carrier<TAB>ontime_flights`` for the ``n`` best carriers, rank 1 first."""
    top = punctuality.top_ontime_carriers(flights, n=n)
    write_key_values(top, f"{out_dir}/report", "carrier", "ontime_flights",
                     order_by=["rank"], single_file=True)
    counts = _missing_count(flights, _missing("carrier", "dep_delay", "arr_delay"),
                            "missing_carrier_or_delay", out_dir)
    log.info("on-time carriers report %s: %s", out_dir, counts)
    return top


AIRPORT_TRAFFIC_REPORT_JOB_SQL = f"""WITH {_LINE_FLIGHTS_CTE}, {MOVEMENTS_BODY}
SELECT airport, movements, CAST(rank AS INTEGER) AS rank FROM (
  SELECT airport, movements, row_number() OVER (ORDER BY movements DESC, airport) AS rank
  FROM movements) WHERE rank <= 1000"""


def airport_traffic_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines to the text report of the 1,000 busiest airports."""
    out_dir = new_output_path(spark, "airport_traffic_report")
    return airport_traffic_report(_ingest(spark, base_dir, out_dir), out_dir)


TRAFFIC_CONCENTRATION_REPORT_JOB_SQL = (
    f"WITH {_LINE_FLIGHTS_CTE}, {MOVEMENTS_BODY}," + concentration_ctes("movements") + """
SELECT r.label, r.value FROM concentration c,
LATERAL (VALUES ('airports', CAST(c.airports AS DOUBLE)),
                ('total_movements', CAST(c.total_movements AS DOUBLE)),
                ('top_movements', CAST(c.top_movements AS DOUBLE)),
                ('rest_movements', CAST(c.rest_movements AS DOUBLE)),
                ('top_share', c.top_share),
                ('rest_share', c.rest_share)) AS r(label, value)""")


def traffic_concentration_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines to the six-line traffic concentration report."""
    out_dir = new_output_path(spark, "traffic_concentration_report")
    return concentration_report(_ingest(spark, base_dir, out_dir), out_dir)


ONTIME_CARRIERS_REPORT_JOB_SQL = f"""WITH {_LINE_FLIGHTS_CTE},
counts AS (
  SELECT carrier, count(*) AS ontime_flights FROM flights
  WHERE carrier IS NOT NULL AND dep_delay = 0 AND arr_delay = 0 GROUP BY carrier)
SELECT carrier, ontime_flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY ontime_flights DESC, carrier) AS rank FROM counts)
WHERE rank <= 10"""


def ontime_carriers_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines to the text report of the ten most on-time carriers."""
    out_dir = new_output_path(spark, "ontime_carriers_report")
    return ontime_carriers_report(_ingest(spark, base_dir, out_dir), out_dir)


# Boards --------------------------------------------------------------------

def origin_carrier_board(flights: DataFrame, board: DataFrame, out_dir: str,
                         n: int = 10) -> DataFrame:
    """Merge the top ``n`` carriers by on-time departures per origin into the board."""
    fresh = punctuality.top_carriers_by_origin(flights, n=n)
    _missing_count(flights, _missing("origin", "carrier", "dep_delay"),
                   "missing_origin_carrier_or_delay", out_dir)
    return upsert_snapshot(board, fresh, schemas.BOARD_KEYS["origin_carrier_board"],
                           f"{out_dir}/board")


def origin_dest_board(flights: DataFrame, board: DataFrame, out_dir: str,
                      n: int = 10) -> DataFrame:
    """Merge the top ``n`` destinations by on-time departures per origin into the board."""
    fresh = punctuality.top_destinations_by_origin(flights, n=n)
    _missing_count(flights, _missing("origin", "dest", "dep_delay"),
                   "missing_origin_dest_or_delay", out_dir)
    return upsert_snapshot(board, fresh, schemas.BOARD_KEYS["origin_dest_board"],
                           f"{out_dir}/board")


def route_carrier_board(flights: DataFrame, board: DataFrame, out_dir: str,
                        n: int = 10) -> DataFrame:
    """Merge the ``n`` highest mean arrival delays per route into the board."""
    fresh = punctuality.route_carrier_delays(flights, n=n, keep="highest")
    _missing_count(flights, _missing("origin", "dest", "carrier", "arr_delay"),
                   "missing_route_carrier_or_delay", out_dir)
    return upsert_snapshot(board, fresh, schemas.BOARD_KEYS["route_carrier_board"],
                           f"{out_dir}/board")


def trip_board(flights: DataFrame, board: DataFrame, out_dir: str) -> DataFrame:
    """Merge the best stopover trip per (origin, via, dest, date) into the board."""
    fresh = itineraries.best_itineraries(flights, n=1)
    _missing_count(flights, quality.reject_conditions()["best_itineraries"],
                   "not_a_leg", out_dir)
    return upsert_snapshot(board, fresh, schemas.BOARD_KEYS["trip_board"],
                           f"{out_dir}/board")


def origin_carrier_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines, rank carriers per origin and merge into the origin-carrier board."""
    out_dir = new_output_path(spark, "origin_carrier_board")
    return origin_carrier_board(_ingest(spark, base_dir, out_dir),
                                read_board(spark, base_dir, "origin_carrier_board"), out_dir)


def origin_dest_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines, rank destinations per origin and merge into the origin-dest board."""
    out_dir = new_output_path(spark, "origin_dest_board")
    return origin_dest_board(_ingest(spark, base_dir, out_dir),
                             read_board(spark, base_dir, "origin_dest_board"), out_dir)


def route_carrier_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines, rank carriers per route and merge into the route board."""
    out_dir = new_output_path(spark, "route_carrier_board")
    return route_carrier_board(_ingest(spark, base_dir, out_dir),
                               read_board(spark, base_dir, "route_carrier_board"), out_dir)


def trip_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lines, find the best stopover trips and merge into the trip board."""
    out_dir = new_output_path(spark, "trip_board")
    return trip_board(_ingest(spark, base_dir, out_dir),
                      read_board(spark, base_dir, "trip_board"), out_dir)


# Nightly -------------------------------------------------------------------

def nightly_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed lines once and produce all seven reports and boards.

    Returns one row per output: its name, folder and row count.
    """
    out_dir = new_output_path(spark, "nightly")
    flights = _ingest(spark, base_dir, out_dir)
    outputs: list[tuple[str, str, DataFrame]] = []
    for name, build in (("airport_traffic_report", airport_traffic_report),
                        ("traffic_concentration_report", concentration_report),
                        ("ontime_carriers_report", ontime_carriers_report)):
        frame = build(flights, f"{out_dir}/{name}")
        outputs.append((name, f"{out_dir}/{name}/report", frame))
    for name, build in (("origin_carrier_board", origin_carrier_board),
                        ("origin_dest_board", origin_dest_board),
                        ("route_carrier_board", route_carrier_board),
                        ("trip_board", trip_board)):
        frame = build(flights, read_board(spark, base_dir, name), f"{out_dir}/{name}")
        outputs.append((name, f"{out_dir}/{name}/board", frame))
    summary = None
    for name, path, frame in outputs:
        row = frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
