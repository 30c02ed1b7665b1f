"""Small flight_lines tables for tests."""

from datetime import datetime

from flightlens import schemas

LANDED = datetime(2008, 3, 5, 6, 0, 0)


def make_lines(spark, texts, src_file="f1.csv", landed_at=LANDED, start=1):
    """A flight_lines table from raw texts, numbered from ``start``."""
    rows = [(src_file, start + i, landed_at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.FLIGHT_LINES)
