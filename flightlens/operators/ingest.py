"""Raw comma-separated on-time lines into typed flight fields.

Fields are taken by position after splitting at every comma, because the
positions assume it (a quoted city holding a comma shifts later fields and
the row is then usually malformed).  Each field is trimmed of white space
and control characters, stripped of double quotes, and empty text is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import field, is_header, parse_decimal, parse_iso_date, split_unquoted
from flightlens.operators.dedupe import latest_per_key

HEADER_PREFIX = "flight_date,"

# Zero-based positions of the fields the jobs use.
POSITIONS = {
    "flight_date": 0,
    "carrier": 2,
    "origin": 4,
    "dest": 6,
    "dep_time": 8,
    "dep_delay": 10,
    "leg_delay": 12,
    "arr_delay": 13,
}

# A complete line has at least this many fields.
MIN_FIELDS = 14

PARSED_COLUMNS = ["flight_date", "carrier", "origin", "dest", "dep_time",
                  "dep_delay", "leg_delay", "arr_delay", "malformed"]


def parsed_columns(line: Column, positions: dict[str, int] | None = None,
                   fields: Column | None = None) -> dict[str, Column]:
    """Typed columns parsed from a raw line, plus ``malformed``.

    ``fields`` is the line already split; without it, every comma splits.
    ``positions`` moves fields, or names further ones to be kept as text.

    A line is malformed when it has fewer than 14 fields, or when the date
    or one of the three delays is present but unusable.
    """
    pos = {**POSITIONS, **(positions or {})}
    fields = F.split(line, ",", -1) if fields is None else fields
    raw = {name: field(fields, i) for name, i in pos.items()}
    out = _typed_fields(raw)
    out["malformed"] = _is_malformed(F.size(fields), raw, out)
    return out


def _typed_fields(raw: dict[str, Column]) -> dict[str, Column]:
    parsers = {"flight_date": parse_iso_date, "dep_delay": parse_decimal,
               "leg_delay": parse_decimal, "arr_delay": parse_decimal}
    return {name: parsers[name](value) if name in parsers else value for name, value in raw.items()}


def _is_malformed(pieces: Column, raw: dict[str, Column], typed: dict[str, Column]) -> Column:
    unusable = F.lit(False)
    for name in ("flight_date", "dep_delay", "leg_delay", "arr_delay"):
        unusable = unusable | (raw[name].isNotNull() & typed[name].isNull())
    return (pieces < MIN_FIELDS) | unusable


def with_parsed(lines: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """``lines`` with the columns of :func:`parsed_columns` added.

    Splitting, cleaning and typing are projections of their own: within one, Spark
    would split a line again for each field, and clean a field again for each use.
    """
    pos = {**POSITIONS, **(positions or {})}
    split = lines.withColumn("_fields", F.split("line", ",", -1))
    cleaned = split.withColumns({"_pieces": F.size("_fields"),
                                 **{f"_{name}": field(F.col("_fields"), i) for name, i in pos.items()}})
    raw = {name: F.col(f"_{name}") for name in pos}
    typed = cleaned.withColumns(_typed_fields(raw))
    malformed = _is_malformed(F.col("_pieces"), raw, {name: F.col(name) for name in pos})
    return typed.withColumn("malformed", malformed).drop("_fields", "_pieces", *[f"_{name}" for name in pos])


def parse_flight_lines(lines: DataFrame, header_prefix: str | None = HEADER_PREFIX,
                       positions: dict[str, int] | None = None) -> DataFrame:
    """Every non-header raw row parsed by position, repeats included.

    Output: those of ``src_file, line_no, landed_at`` that ``lines`` has, which
    lines of plain text files lack, and the parsed columns.
    """
    if header_prefix:
        lines = lines.where(~is_header("line", header_prefix))
    origin = [c for c in ("src_file", "line_no", "landed_at") if c in lines.columns]
    return with_parsed(lines, positions).select(*origin, *PARSED_COLUMNS)


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row per (src_file, line_no): the copy with the latest landed_at."""
    return latest_per_key(lines, ["src_file", "line_no"], "landed_at")


def flagged_latest_lines(lines: DataFrame, header_prefix: str | None = HEADER_PREFIX,
                         positions: dict[str, int] | None = None) -> DataFrame:
    """Latest copy of each line with ``is_header``, parsed columns and, if malformed, raw text.

    Lines are parsed after copies are dropped: by then they are spread over all tasks,
    even if a delivery came as one unsplittable file.
    """
    header = is_header("line", header_prefix) if header_prefix else F.lit(False)
    parsed = with_parsed(latest_lines(lines).withColumn("is_header", header), positions)
    return parsed.withColumn("line", F.when(~F.col("is_header") & F.col("malformed"), F.col("line")))


def ingest_flight_lines(lines: DataFrame, header_prefix: str | None = HEADER_PREFIX,
                        positions: dict[str, int] | None = None) -> DataFrame:
    """The typed flight table: one row per (src_file, line_no), latest copy,
    headers dropped, parsed by position with a ``malformed`` flag."""
    flagged = flagged_latest_lines(lines, header_prefix, positions)
    return (flagged.where(~F.col("is_header"))
            .select("src_file", "line_no", *PARSED_COLUMNS))


def quote_aware_flights(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """The typed flight table with commas inside double quotes kept as text.

    The same rows as :func:`ingest_flight_lines`, with ``repaired`` true for lines
    that have such a comma; all others parse alike either way.
    """
    rows = (latest_lines(lines).where(~is_header("line", header_prefix))
            .withColumn("_fields", split_unquoted("line")))
    repaired = F.size("_fields") < F.size(F.split("line", ",", -1))
    parsed = parsed_columns(F.col("line"), fields=F.col("_fields"))
    return rows.select("src_file", "line_no", *[c.alias(n) for n, c in parsed.items()],
                       repaired.alias("repaired"))


def ingest_counts(lines: DataFrame, header_prefix: str | None = HEADER_PREFIX,
                  positions: dict[str, int] | None = None) -> DataFrame:
    """One row: lines read, repeats dropped, headers dropped and malformed lines."""
    newest_first = Window.partitionBy("src_file", "line_no").orderBy(F.col("landed_at").desc())
    numbered = lines.withColumn("_copy", F.row_number().over(newest_first))
    header = is_header("line", header_prefix) if header_prefix else F.lit(False)
    malformed = parsed_columns(F.col("line"), positions)["malformed"]
    kept = F.col("_copy") == 1
    return numbered.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~kept).alias("repeats_dropped"),
        F.count_if(kept & header).alias("headers_dropped"),
        F.count_if(kept & ~header & malformed).alias("malformed"))
