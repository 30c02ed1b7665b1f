"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps every job independent of schema
inference and fails early when a delivery changes shape.
"""

from pyspark.sql import types as T

FLIGHT_LEGS = T.StructType([
    T.StructField("leg_id", T.LongType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight_num", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("leg_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("diverted", T.BooleanType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FLIGHT_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Typed flights parsed from raw lines, one row per (src_file, line_no).
PARSED_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("leg_delay", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("malformed", T.BooleanType()),
])

ORIGIN_CARRIER_BOARD = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ontime_flights", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

ORIGIN_DEST_BOARD = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("ontime_flights", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

ROUTE_CARRIER_BOARD = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("mean_arr_delay", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

TRIP_BOARD = T.StructType([
    T.StructField("trip_key", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("via", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("leg1_date", T.DateType()),
    T.StructField("leg1_time", T.StringType()),
    T.StructField("leg2_date", T.DateType()),
    T.StructField("leg2_time", T.StringType()),
    T.StructField("leg2_delay", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "flight_legs": FLIGHT_LEGS,
    "flight_lines": FLIGHT_LINES,
    "origin_carrier_board": ORIGIN_CARRIER_BOARD,
    "origin_dest_board": ORIGIN_DEST_BOARD,
    "route_carrier_board": ROUTE_CARRIER_BOARD,
    "trip_board": TRIP_BOARD,
}

# Keys of the keyed result tables: an upsert replaces rows by these columns.
BOARD_KEYS = {
    "origin_carrier_board": ["origin", "carrier"],
    "origin_dest_board": ["origin", "dest"],
    "route_carrier_board": ["origin", "dest", "carrier"],
    "trip_board": ["trip_key", "rank"],
}
