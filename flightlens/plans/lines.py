"""Queries over raw flight_lines: parsing, repeats, lateness and file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import ingest, quality
from flightlens.sources.tables import read_flight_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flight_lines(spark, base_dir)


def _sql_field(i: int) -> str:
    """DuckDB text of cleaned field ``i``: trimmed, unquoted, empty as NULL."""
    trimmed = (f"regexp_replace(parts[{i + 1}], '^[\\x00-\\x20\\x7F]+|[\\x00-\\x20\\x7F]+$', "
               "'', 'g')")
    return f"nullif(replace({trimmed}, '\"', ''), '')"


def _sql_decimal(i: int) -> str:
    f = _sql_field(i)
    return (f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN CAST({f} AS DOUBLE) END")


def _sql_date(i: int) -> str:
    f = _sql_field(i)
    return (f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({f} AS DATE) END")


IS_HEADER_SQL = ("starts_with(regexp_replace(line, '^[\\x00-\\x20\\x7F]+|[\\x00-\\x20\\x7F]+$', "
                  "'', 'g'), 'flight_date,')")

# Malformed: fewer than 14 fields, or a date or delay present but unusable.
MALFORMED_SQL = f"""(len(parts) < 14
   OR ({_sql_field(0)} IS NOT NULL AND ({_sql_date(0)}) IS NULL)
   OR ({_sql_field(10)} IS NOT NULL AND ({_sql_decimal(10)}) IS NULL)
   OR ({_sql_field(12)} IS NOT NULL AND ({_sql_decimal(12)}) IS NULL)
   OR ({_sql_field(13)} IS NOT NULL AND ({_sql_decimal(13)}) IS NULL))"""

# Parsed columns of a raw line, given ``parts`` = the line split at every comma.
PARSED_SELECT_SQL = f"""
  {_sql_date(0)} AS flight_date,
  {_sql_field(2)} AS carrier,
  {_sql_field(4)} AS origin,
  {_sql_field(6)} AS dest,
  {_sql_field(8)} AS dep_time,
  {_sql_decimal(10)} AS dep_delay,
  {_sql_decimal(12)} AS leg_delay,
  {_sql_decimal(13)} AS arr_delay,
  {MALFORMED_SQL} AS malformed"""

# The typed flight table as ingested: latest copy per (src_file, line_no),
# headers dropped.
INGEST_CTE = f"""
latest AS (
  SELECT src_file, line_no, landed_at, line, string_split(line, ',') AS parts
  FROM flight_lines
  QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY landed_at DESC) = 1),
ingested AS (
  SELECT src_file, line_no, landed_at, {PARSED_SELECT_SQL}
  FROM latest WHERE NOT {IS_HEADER_SQL})"""


PARSE_FLIGHT_LINES_SQL = f"""
SELECT src_file, line_no, landed_at, {PARSED_SELECT_SQL}
FROM (SELECT *, string_split(line, ',') AS parts FROM flight_lines)
WHERE NOT {IS_HEADER_SQL}"""


def parse_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line parsed into typed fields by position, headers skipped,
    repeats kept."""
    return ingest.parse_flight_lines(_lines(spark, base_dir))


DUPLICATE_FLIGHT_LINES_SQL = """
SELECT src_file, line_no, count(*) AS copies, count(DISTINCT landed_at) AS deliveries,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT line) = 1 AS same_text
FROM flight_lines GROUP BY src_file, line_no HAVING count(*) > 1"""


def duplicate_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines received more than once, re-deliveries told from copies."""
    return quality.duplicate_flight_lines(_lines(spark, base_dir))


LATE_FLIGHT_LINES_SQL = f"""WITH {INGEST_CTE}
SELECT src_file, line_no, flight_date, landed_at, lag_days FROM (
  SELECT *, CAST(floor(epoch(landed_at) / 86400) - (epoch(CAST(flight_date AS TIMESTAMP)) / 86400)
                 AS INTEGER) AS lag_days
  FROM ingested WHERE flight_date IS NOT NULL)
WHERE lag_days > 14"""


def late_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose flight happened more than fourteen days before their file landed."""
    return quality.late_flight_lines(_lines(spark, base_dir))


FILE_QUALITY_SUMMARY_SQL = f"""
WITH delivery AS (
  SELECT src_file, landed_at, line_no, any_value(line) AS line FROM flight_lines
  WHERE (src_file, landed_at) IN (SELECT (src_file, max(landed_at)) FROM flight_lines GROUP BY src_file)
  GROUP BY src_file, landed_at, line_no),
typed AS (
  SELECT src_file, landed_at, {IS_HEADER_SQL} AS is_header, {PARSED_SELECT_SQL}
  FROM (SELECT *, string_split(line, ',') AS parts FROM delivery))
SELECT src_file, landed_at, count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND malformed) AS malformed,
       count(*) FILTER (WHERE NOT is_header AND (origin IS NULL OR dest IS NULL)) AS missing_airport,
       count(*) FILTER (WHERE NOT is_header AND date_diff('day', flight_date, CAST(landed_at AS DATE)) > 14)
         AS late_lines,
       min(flight_date) FILTER (WHERE NOT is_header) AS min_flight_date,
       max(flight_date) FILTER (WHERE NOT is_header) AS max_flight_date
FROM typed GROUP BY src_file, landed_at"""


def file_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, malformed, missing airports, late and dates."""
    return quality.file_quality_summary(_lines(spark, base_dir))


DELIVERY_QUALITY_SQL = f"""
WITH per_line AS (
  SELECT src_file, landed_at, line_no, any_value(line) AS line
  FROM flight_lines GROUP BY src_file, landed_at, line_no),
flagged AS (
  SELECT src_file, landed_at, {IS_HEADER_SQL} AS is_header, {MALFORMED_SQL} AS malformed
  FROM (SELECT *, string_split(line, ',') AS parts FROM per_line))
SELECT src_file, landed_at, count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND malformed) AS malformed
FROM flagged GROUP BY src_file, landed_at"""


def delivery_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery (src_file, landed_at): lines, header lines and malformed lines."""
    return quality.delivery_quality(_lines(spark, base_dir))
