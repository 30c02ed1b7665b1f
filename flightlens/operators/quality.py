"""Data quality: rows each question must skip, repeated and late deliveries,
and per-file summaries.

Bad rows are reported, never ranked as data and never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import is_header, utc_day_lag
from flightlens.operators.dedupe import latest_per_key
from flightlens.operators.ingest import (
    HEADER_PREFIX,
    latest_lines,
    parsed_columns,
    with_parsed,
)
from flightlens.operators.itineraries import leg_role


def _missing(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def reject_conditions(cutoff_hour: int = 12) -> dict[str, Column]:
    """Per question, the condition under which a flight must be skipped."""
    return {
        "top_airports": _missing("origin", "dest"),
        "traffic_concentration": _missing("origin", "dest"),
        "top_ontime_carriers": _missing("carrier", "dep_delay", "arr_delay"),
        "top_carriers_by_origin": _missing("origin", "carrier", "dep_delay"),
        "top_destinations_by_origin": _missing("origin", "dest", "dep_delay"),
        "route_carrier_delays": _missing("origin", "dest", "carrier", "arr_delay"),
        "best_itineraries": leg_role(cutoff_hour).isNull(),
    }


def valid_rows(flights: DataFrame, query: str) -> DataFrame:
    """The flights ``query`` can use: those with every field it needs."""
    return flights.where(~reject_conditions()[query])


def rejected_flights(flights: DataFrame, query: str) -> DataFrame:
    """The flights ``query`` must skip, with all their columns."""
    return flights.where(reject_conditions()[query])


def rejected_rows(flights: DataFrame) -> DataFrame:
    """One row per (query, leg_id) where the flight fails that query's needs.

    All questions are judged in one pass: each flight yields the array of
    question names it fails, which is then exploded.
    """
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in reject_conditions().items()]),
        lambda q: q.isNotNull())
    return flights.select(F.explode(failed).alias("query"), "leg_id")


def reject_counts(flights: DataFrame) -> DataFrame:
    """Number of skipped flights per question, every question listed.

    One global aggregation, then one row per question.
    """
    conds = reject_conditions()
    counts = flights.agg(*[F.count_if(c).alias(name) for name, c in conds.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in conds)
    return counts.selectExpr(f"stack({len(conds)}, {pairs}) AS (query, rejects)")


def duplicate_flight_lines(lines: DataFrame) -> DataFrame:
    """Raw (src_file, line_no) keys received more than once.

    Aggregated per delivery first and then per key, so counting distinct
    deliveries needs no distinct aggregate.  ``same_text`` compares two 64-bit
    hashes of each text, so that no text is sorted or shuffled.
    """
    hashes = {"a": F.xxhash64("line"), "b": F.xxhash64(F.lit("second"), "line")}
    per_delivery = (lines.groupBy("src_file", "line_no", "landed_at")
                    .agg(F.count(F.lit(1)).alias("_copies"),
                         *[F.min(h).alias(f"_lo_{k}") for k, h in hashes.items()],
                         *[F.max(h).alias(f"_hi_{k}") for k, h in hashes.items()]))
    same = [F.min(f"_lo_{k}") == F.max(f"_hi_{k}") for k in hashes]
    return (per_delivery.groupBy("src_file", "line_no")
            .agg(F.sum("_copies").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 (same[0] & same[1]).alias("same_text"))
            .where(F.col("copies") > 1))


def late_flight_lines(lines: DataFrame, max_lag_days: int = 14,
                      header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Ingested lines whose flight date lies more than ``max_lag_days`` before
    the UTC date their delivery landed."""
    latest = latest_lines(lines).where(~is_header("line", header_prefix))
    dated = latest.select("src_file", "line_no", "landed_at",
                          parsed_columns(F.col("line"))["flight_date"].alias("flight_date"))
    return (dated.where(F.col("flight_date").isNotNull())
            .withColumn("lag_days", utc_day_lag("flight_date", "landed_at"))
            .where(F.col("lag_days") > max_lag_days)
            .select("src_file", "line_no", "flight_date", "landed_at", "lag_days"))


def late_loaded_legs(legs: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Legs first loaded more than ``max_lag_days`` after they flew."""
    first = latest_per_key(legs, ["leg_id"], "loaded_at", newest=False)
    return (first.where(F.col("flight_date").isNotNull())
            .select("leg_id", "flight_date", F.col("loaded_at").alias("first_loaded_at"),
                    utc_day_lag("flight_date", "loaded_at").alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days))


def file_quality_summary(lines: DataFrame, max_lag_days: int = 14,
                         header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Per file, by its latest delivery: lines, headers, malformed, missing airports,
    flights more than ``max_lag_days`` old when they landed, and the span of dates.

    Lines are read once and measured per delivery; the latest delivery is then
    picked among those few rows.
    """
    measures = _delivery_measures(lines, header_prefix, max_lag_days)
    return latest_per_key(measures, ["src_file"], "landed_at")


def board_rank_changes(old_board: DataFrame, new_ranking: DataFrame,
                       keys: list[str], flights_col: str = "ontime_flights") -> DataFrame:
    """Compare a stored board with a fresh ranking: entries, exits and moves."""
    old = old_board.select(*keys, F.col("rank").alias("old_rank"),
                           F.col(flights_col).alias("old_flights"))
    new = new_ranking.select(*keys, F.col("rank").alias("new_rank"),
                             F.col(flights_col).alias("new_flights"))
    change = (F.when(F.col("old_rank").isNull(), F.lit("new"))
               .when(F.col("new_rank").isNull(), F.lit("dropped"))
               .when(F.col("new_rank") < F.col("old_rank"), F.lit("up"))
               .when(F.col("new_rank") > F.col("old_rank"), F.lit("down"))
               .otherwise(F.lit("same")))
    joined = old.join(new, keys, "full")
    return joined.select(*keys, F.col("old_rank").cast("int"), F.col("new_rank").cast("int"),
                         F.col("old_flights").cast("long"), F.col("new_flights").cast("long"),
                         change.alias("change"))


def delivery_quality(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Per delivery (src_file, landed_at): lines (each line_no once), header
    lines and malformed non-header lines."""
    return (_delivery_measures(lines, header_prefix, 14)
            .select("src_file", "landed_at", "lines", "header_lines", "malformed"))


def _delivery_measures(lines: DataFrame, header_prefix: str, max_lag_days: int) -> DataFrame:
    """Counts and dates of each delivery, in which each line_no counts once."""
    header = F.col("_header")
    flags = {"header_lines": header,
             "malformed": ~header & F.col("malformed"),
             "missing_airport": ~header & (F.col("origin").isNull() | F.col("dest").isNull())}
    day = F.when(~header, F.col("flight_date"))
    per_line = (with_parsed(lines.withColumn("_header", is_header("line", header_prefix)))
                .groupBy("src_file", "landed_at", "line_no")
                .agg(*[F.max(flag.cast("int")).alias(name) for name, flag in flags.items()],
                     F.max(day).alias("_day")))
    late = utc_day_lag("_day", "landed_at") > max_lag_days
    return (per_line.groupBy("src_file", "landed_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.sum(name).cast("long").alias(name) for name in flags],
                 F.count_if(late).alias("late_lines"),
                 F.min("_day").alias("min_flight_date"), F.max("_day").alias("max_flight_date")))
