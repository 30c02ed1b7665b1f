"""Column expressions used inside the jobs; all run in the JVM."""

from flightlens.functions.fields import (
    clean_field,
    field,
    is_header,
    nan_to_null,
    parse_decimal,
    parse_iso_date,
    plain_number,
    split_unquoted,
    trim_controls,
)
from flightlens.functions.legs import dep_hour, format_date, trip_key, utc_day_lag

__all__ = [
    "clean_field",
    "dep_hour",
    "field",
    "format_date",
    "is_header",
    "nan_to_null",
    "parse_decimal",
    "parse_iso_date",
    "plain_number",
    "split_unquoted",
    "trim_controls",
    "trip_key",
    "utc_day_lag",
]
