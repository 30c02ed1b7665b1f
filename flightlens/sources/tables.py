"""Readers of the typed tables kept as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema.

    Parquet scans keep predicate pushdown and column pruning, so later
    filters and projections reach the files.
    """
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_flight_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_legs")


def read_flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_lines")


def read_board(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    if name not in schemas.BOARD_KEYS:
        raise ValueError(f"unknown board {name!r}")
    return read_table(spark, base_dir, name)
