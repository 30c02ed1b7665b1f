"""Jobs over raw deliveries: a quality gate, a directory of airports, and trips of several flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import deliveries
from flightlens.operators.ingest import PARSED_COLUMNS, flagged_latest_lines
from flightlens.operators.multi_stop import earliest_arrivals
from flightlens.plans.lines import DELIVERY_QUALITY_SQL, INGEST_CTE, IS_HEADER_SQL, PARSED_SELECT_SQL
from flightlens.session import new_output_path
from flightlens.sources.tables import read_flight_lines

# A delivery with a greater share of malformed lines is rejected.
MAX_MALFORMED = 0.007

GATED_FLIGHT_INGEST_SQL = f"""WITH judged AS ({DELIVERY_QUALITY_SQL}),
accepted AS (
  SELECT * FROM flight_lines SEMI JOIN judged j ON flight_lines.src_file = j.src_file
    AND flight_lines.landed_at = j.landed_at AND (j.lines = j.header_lines OR j.malformed / (j.lines - j.header_lines) <= {MAX_MALFORMED})),
latest AS (
  SELECT *, string_split(line, ',') AS parts FROM accepted
  QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY landed_at DESC) = 1)
SELECT src_file, line_no, landed_at, {PARSED_SELECT_SQL} FROM latest WHERE NOT {IS_HEADER_SQL}"""


def gated_ingest(lines: DataFrame, out_dir: str, max_malformed: float = MAX_MALFORMED) -> DataFrame:
    """Ingest the deliveries that pass, and set the others aside as a whole.

    Writes ``deliveries`` (each one's counts and verdict), ``quarantine`` (all raw
    lines of rejected deliveries) and ``flights``, which it returns.  A rejected
    delivery replaces nothing, so its file keeps the lines of the last good one.
    """
    spark = lines.sparkSession
    deliveries.judged_deliveries(lines, max_malformed).write.mode("errorifexists").parquet(f"{out_dir}/deliveries")
    judged = spark.read.parquet(f"{out_dir}/deliveries")
    delivery = ["src_file", "landed_at"]
    lines.join(judged.where("not accepted").select(*delivery), delivery, "left_semi") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    passed = lines.join(judged.where("accepted").select(*delivery), delivery, "left_semi")
    (flagged_latest_lines(passed).where(~F.col("is_header")).select("src_file", "line_no", "landed_at", *PARSED_COLUMNS)
     .write.mode("errorifexists").parquet(f"{out_dir}/flights"))
    return spark.read.parquet(f"{out_dir}/flights")


def gated_flight_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed flights of all deliveries that are good enough."""
    return gated_ingest(read_flight_lines(spark, base_dir), new_output_path(spark, "gated_flight_ingest"))


def _sql_name(i: int) -> str:
    trimmed = f"regexp_replace(parts[{i + 1}], '^[\\x00-\\x20\\x7F]+|[\\x00-\\x20\\x7F]+$', '', 'g')"
    return f"nullif(replace({trimmed}, '\"', ''), '')"


# A field is a run of characters that are no comma, or stand inside double quotes.
AIRPORT_DIRECTORY_SQL = f"""WITH {INGEST_CTE},
fields AS (
  SELECT regexp_extract_all(',' || l.line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1) AS parts
  FROM latest l SEMI JOIN ingested i ON l.src_file = i.src_file AND l.line_no = i.line_no),
named AS (
  SELECT {_sql_name(4)} AS airport, {_sql_name(5)} AS city FROM fields
  UNION ALL SELECT {_sql_name(6)}, {_sql_name(7)} FROM fields),
counted AS (
  SELECT airport, city, count(*) AS n FROM named WHERE airport IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT airport, city, CAST(sum(n) OVER (PARTITION BY airport) AS BIGINT) AS namings,
       count(*) OVER (PARTITION BY airport) AS city_texts
FROM counted QUALIFY row_number() OVER (PARTITION BY airport ORDER BY n DESC, city) = 1"""


def airport_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of airport codes and city names, and return it."""
    path = new_output_path(spark, "airport_directory")
    deliveries.airport_directory(read_flight_lines(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def multi_stop_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest same-day arrival between every two airports with one to four flights."""
    flights = flagged_latest_lines(read_flight_lines(spark, base_dir), positions={"arr_time": 11}).where(~F.col("is_header"))
    return earliest_arrivals(flights)
