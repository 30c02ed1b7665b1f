"""Learned models over flights, trained and scored with Spark ML.

Features use only schedule fields known before departure: carrier, origin,
destination, flight number, scheduled hour, and the weekday and month of the
flight date.  No delay ever enters a feature.  The month is encoded on the
circle (sine and cosine of its angle and of twice it, as punctuality cycles
twice a year) so months absent from training still get sensible values
between their neighbours.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import dep_hour
from flightlens.session import shared_root

CATEGORICAL = ["carrier", "origin", "dest"]
UNKNOWN = "?"


def schedule_features(flights: DataFrame) -> DataFrame:
    """Flights with the model inputs added as plain columns.

    Unknown codes become ``?``; an unusable departure time gets hour 25 and
    an unknown flight number band 99, categories of their own, so every row
    can be scored.
    """
    month = (F.month("flight_date") - 1) / F.lit(12.0) * F.lit(2 * math.pi)
    return flights.withColumns({
        **{f"{c}_code": F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL},
        "hour": F.coalesce(dep_hour("dep_time"), F.lit(25)).cast("double"),
        "weekday": F.dayofweek("flight_date").cast("double"),
        "season_sin": F.sin(month),
        "season_cos": F.cos(month),
        "season_sin2": F.sin(month * 2),
        "season_cos2": F.cos(month * 2),
        "flight_band": F.coalesce(F.floor(F.col("flight_num") / 500), F.lit(99)).cast("double"),
    })


def _encoders(one_hot_numeric: list[str]) -> tuple[list, list[str]]:
    indexer = StringIndexer(inputCols=[f"{c}_code" for c in CATEGORICAL],
                            outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoded_in = [f"{c}_idx" for c in CATEGORICAL] + one_hot_numeric
    encoded_out = [f"{c}_vec" for c in encoded_in]
    encoder = OneHotEncoder(inputCols=encoded_in, outputCols=encoded_out, handleInvalid="keep")
    return [indexer, encoder], encoded_out


def split_by_date(df: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    """Rows before ``split_date`` train, rows on or after it test; undated rows are unused."""
    cut = F.to_date(F.lit(split_date))
    return (df.where(F.col("flight_date") < cut), df.where(F.col("flight_date") >= cut))


SEASON = ["season_sin", "season_cos", "season_sin2", "season_cos2"]


def ontime_departure_classifier(flights: DataFrame, split_date: str = "2028-05-01",
                                reg_param: float = 0.01) -> DataFrame:
    """Logistic model of ``dep_delay == 0``; returns ``leg_id, p_ontime`` for
    the held-out flights on or after ``split_date``."""
    numeric = ["hour", "weekday", "flight_band"]
    # Training passes over the features many times; deduplicate the flights only once.
    labelled = _checkpointed(
        schedule_features(flights.where(F.col("dep_delay").isNotNull()))
        .select("leg_id", "flight_date", *[f"{c}_code" for c in CATEGORICAL], *numeric, *SEASON,
                (F.col("dep_delay") == 0).cast("double").alias("label")))
    train, test = split_by_date(labelled, split_date)
    stages, encoded = _encoders(numeric)
    assembler = VectorAssembler(inputCols=[*encoded, *SEASON], outputCol="features")
    model = Pipeline(stages=[*stages, assembler,
                             LogisticRegression(regParam=reg_param, maxIter=100)]).fit(train)
    scored = model.transform(test)
    return scored.select("leg_id", vector_to_array("probability")[1].alias("p_ontime"))


# Factors of the additive median model of arrival delay.
DELAY_FACTORS = ("hour", "carrier_code", "origin_code")


def arrival_delay_regressor(flights: DataFrame, split_date: str = "2028-05-01",
                            factors: tuple[str, ...] = DELAY_FACTORS, rounds: int = 3,
                            shrink: float = 20.0, accuracy: int = 2000) -> DataFrame:
    """Robust additive model of signed arrival delay, fitted by median polish.

    prediction = overall median + effect(hour) + effect(carrier) +
    effect(origin).  Each round refits one factor's effects as the median
    residual of its groups given the others (backfitting with medians, which
    targets absolute error), shrunk by ``n / (n + shrink)`` so a group with
    few flights stays near zero.  Medians come from mergeable quantile
    summaries; effect tables hold one row per group and are checkpointed so
    the rounds do not nest their plans.  Unknown groups get effect zero.
    Returns ``leg_id, predicted_delay`` for flights on or after ``split_date``.
    """
    labelled = _checkpointed(schedule_features(flights.where(F.col("leg_delay").isNotNull()))
                             .select("leg_id", "flight_date", "leg_delay", *factors))
    train, test = split_by_date(labelled, split_date)
    train = train.select("leg_delay", *factors)
    overall = train.agg(F.percentile_approx("leg_delay", 0.5, accuracy)).first()[0]
    if overall is None:
        return test.select("leg_id", F.lit(None).cast("double").alias("predicted_delay"))
    effects: dict[str, DataFrame] = {}

    def with_effects(df: DataFrame, skip: str | None = None) -> tuple[DataFrame, Column]:
        total = F.lit(float(overall))
        for name, table in effects.items():
            if name != skip:
                df = df.join(table, name, "left")
                total = total + F.coalesce(F.col(f"_effect_{name}"), F.lit(0.0))
        return df, total

    for _ in range(rounds):
        for name in factors:
            rows, base = with_effects(train, skip=name)
            fitted = (rows.withColumn("_residual", F.col("leg_delay") - base)
                      .groupBy(name)
                      .agg(F.percentile_approx("_residual", 0.5, accuracy).alias("_median"),
                           F.count(F.lit(1)).alias("_n"))
                      .select(name, (F.col("_median") * F.col("_n")
                                     / (F.col("_n") + F.lit(shrink))).alias(f"_effect_{name}")))
            effects[name] = _checkpointed(fitted)
    scored, prediction = with_effects(test.select("leg_id", *factors))
    return scored.select("leg_id", prediction.cast("double").alias("predicted_delay"))


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


HOUR_SHARES = [f"share_{h:02d}h" for h in range(24)]
PROFILE_FEATURES = ["ontime_share", "mean_dep_delay", "mean_arr_delay", *HOUR_SHARES]


def airport_delay_profile(flights: DataFrame) -> DataFrame:
    """Per airport: departures, arrivals, on-time departure share, mean departure
    and arrival delay of its departures, and the share of its departures in each
    hour of the day (``2400`` counts as hour 0).  Measures of departures are NULL
    where none has the needed field, as for an airport with arrivals only."""
    hour = F.col("hour")
    end = F.explode(F.array(F.struct(F.col("origin").alias("airport"), F.lit(True).alias("departs")),
                            F.struct(F.col("dest").alias("airport"), F.lit(False).alias("departs"))))
    ends = (flights.select(end.alias("end"), (dep_hour("dep_time") % 24).alias("hour"),
                           "dep_delay", "arr_delay")
            .select("end.*", "hour", "dep_delay", "arr_delay")
            .where(F.col("airport").isNotNull()))

    def of_departures(value: Column) -> Column:
        return F.avg(F.when(F.col("departs"), value))

    return (ends.groupBy("airport")
            .agg(F.count_if("departs").alias("departures"),
                 F.count_if(~F.col("departs")).alias("arrivals"),
                 of_departures((F.col("dep_delay") == 0).cast("double")).alias("ontime_share"),
                 of_departures(F.col("dep_delay")).alias("mean_dep_delay"),
                 of_departures(F.col("arr_delay")).alias("mean_arr_delay"),
                 *[of_departures((hour == h).cast("double")).alias(name)
                   for h, name in enumerate(HOUR_SHARES)]))


def airport_delay_clusters(flights: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Every airport in one of ``k`` clusters of similar delay profile (k-means on
    standardised profile features, log traffic included).  An unknown measure
    counts as the mean over the airports where it is known."""
    profile = _checkpointed(airport_delay_profile(flights))
    means = profile.agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES]).first().asDict()
    profile = (profile.na.fill({c: m or 0.0 for c, m in means.items()})
               .withColumn("log_movements", F.log1p(F.col("departures") + F.col("arrivals"))))
    assembler = VectorAssembler(inputCols=[*PROFILE_FEATURES, "log_movements"],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features",
                            withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler,
                             KMeans(k=k, seed=seed, featuresCol="features",
                                    predictionCol="cluster")]).fit(profile)
    return model.transform(profile).select("airport", "cluster", "departures", "arrivals",
                                           *PROFILE_FEATURES)
