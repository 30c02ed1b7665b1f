"""Parsing of comma-separated on-time lines, one field at a time.

Every function returns a Column built from Spark built-ins, so parsing stays
inside whole-stage code generation.  Bad input never raises: an unusable
value becomes NULL and the caller decides whether the row is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space and control characters trimmed from both ends of a field:
# the C0 controls (code points 0 to 31), the space and DEL.
EDGE_CHARS = "".join(chr(c) for c in range(0x21)) + "\x7f"

# A plain decimal number: optional sign, digits, optional fraction.
# NaN, NA, Infinity and exponents are not plain numbers.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A calendar date written yyyy-MM-dd; validity of the day is checked by parsing.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Trim white space and control characters at both ends."""
    return F.btrim(_col(c), F.lit(EDGE_CHARS))


def clean_field(c: Column | str) -> Column:
    """Trim, then drop every double quote; empty text becomes NULL."""
    return F.nullif(F.replace(trim_controls(c), F.lit('"'), F.lit("")), F.lit(""))


def field(fields: Column, i: int) -> Column:
    """Cleaned field ``i`` (zero-based) of a split line; NULL when absent."""
    return clean_field(F.get(fields, F.lit(i)))


def split_unquoted(line: Column | str) -> Column:
    """Split a line at the commas that have an even number of double quotes before them.

    While the line is taken apart, a quote is written as a quote and ``q`` and an
    unquoted comma as a quote and ``s``, so neither can be mistaken for the line's text.
    """
    outside = F.transform(F.split(_col(line), '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit('"s'))).otherwise(part))
    return F.transform(F.split(F.array_join(outside, '"q'), '"s', -1),
                       lambda piece: F.replace(piece, F.lit('"q'), F.lit('"')))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal number as DOUBLE, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """A valid calendar date written yyyy-MM-dd, else NULL.

    The pattern check rejects other spellings such as ``07/04/2027`` or
    ``20270704``; the cast of the remaining ``yyyy-MM-dd`` text then
    rejects impossible days such as ``2028-02-30``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def plain_number(c: Column | str) -> Column:
    """A DOUBLE as plain digits: no exponent, and no fraction when it is whole.

    NaN, the infinities and values of more than 38 digits keep Spark's own text.
    """
    c = _col(c)
    digits = F.rtrim(F.rtrim(c.try_cast("decimal(38, 18)").cast("string"), F.lit("0")), F.lit("."))
    return F.coalesce(F.when(c == F.rint(c), c.try_cast("decimal(38, 0)").cast("string")).otherwise(digits),
                      c.cast("string"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that it never counts as a known delay."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_header(line: Column | str, header_prefix: str) -> Column:
    """True when the trimmed line starts with the header prefix."""
    return F.startswith(trim_controls(line), F.lit(header_prefix))
