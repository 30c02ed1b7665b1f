"""Raw deliveries judged as a whole, and the names of airports that their lines give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import field, is_header, split_unquoted
from flightlens.operators.ingest import HEADER_PREFIX, latest_lines
from flightlens.operators.quality import delivery_quality


def judged_deliveries(lines: DataFrame, max_malformed: float, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Each delivery's counts, and whether its share of malformed lines lets it pass.

    Headers don't count as lines here, and a delivery of headers alone passes.
    """
    share = F.try_divide(F.col("malformed"), F.col("lines") - F.col("header_lines"))
    return (delivery_quality(lines, header_prefix)
            .withColumn("accepted", F.coalesce(share <= max_malformed, F.lit(True))))


def airport_directory(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """City name of every airport code: the one that most lines give it, ties by the smaller text.

    Commas inside double quotes belong to the name.  Lines are counted by code and
    name first, so a busy airport ships one row per name and task.
    """
    fields = split_unquoted("line")
    ends = [F.struct(field(fields, i).alias("airport"), field(fields, i + 1).alias("city")) for i in (4, 6)]
    named = (latest_lines(lines).where(~is_header("line", header_prefix)).select(F.inline(F.array(*ends)))
             .where(F.col("airport").isNotNull() & F.col("city").isNotNull())
             .groupBy("airport", "city").agg(F.count(F.lit(1)).alias("_lines")))
    return (named.groupBy("airport")
            .agg(F.min(F.struct(-F.col("_lines"), "city"))["city"].alias("city"),
                 F.sum("_lines").cast("long").alias("namings"), F.count(F.lit(1)).alias("city_texts")))
