"""Hourly wind production and prices, learnt and checked on a later held-out period.

**Wind production.**  Examples are the UTC hours with a measured wind production (the label) and
a capacity-weighted wind speed.  Features come only from weather and station
values of the same hour: the weighted speed with its square and cube (a
turbine's output grows roughly with the cube of the speed until it reaches
rated power), and the across-station gust, temperature and wind direction.
Grid values, forecasts included, are never features.

**Prices.**  Examples are the priced hours of the mart.  A price is predicted a
day ahead, from the clock and from mart values that are at least 24 hours old.

Examples are ordered by hour; the earliest ``floor(0.8 n)`` train the model
and the rest are predicted.  The model is Spark ML linear regression, fitted
with distributed summary statistics, so training needs no more than a pass
over the training hours however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.timecols import local_time, utc_date
from voltlake.session import written

TRAIN_FRACTION = 0.8
WEATHER_FEATURES = ("wind_gust_ms", "temp_c", "direction_sin", "direction_cos")
SPEED_FEATURES = ("speed", "speed_sq", "speed_cube")

DAY_AHEAD = 24
"""Hours between the latest values a price forecast may use and the hour it is for."""

PRICE_PENALTY = 4.0
"""Ridge penalty of the price model; large, so that a few weeks of prices cannot mislead it."""


def wind_examples(generation_pivot: DataFrame, weighted_speed: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Labelled hours with their features: ``hour``, ``label``, speed and weather columns."""
    labels = generation_pivot.filter(F.col("wind_production_mw").isNotNull()).select(
        "hour", F.col("wind_production_mw").alias("label")
    )
    speed = F.col("wind_speed_ms")
    weighted = weighted_speed.select(
        "hour",
        speed.alias("speed"),
        (speed * speed).alias("speed_sq"),
        (speed * speed * speed).alias("speed_cube"),
    )
    radians = F.radians(F.col("wind_direction_deg"))
    measured = {
        "wind_gust_ms": F.col("wind_gust_ms"),
        "temp_c": F.col("temp_c"),
        "direction_sin": F.sin(radians),
        "direction_cos": F.cos(radians),
    }
    # A missing measure, or an hour without weather, reads as 0.
    weather = weather_hourly.select("hour", *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in measured.items()])
    joined = labels.join(weighted, "hour").join(weather, "hour", "left")
    return joined.fillna(0.0, subset=list(WEATHER_FEATURES))


def split_by_time(examples: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_train``: true for the earliest ``floor(fraction * n)`` hours.

    The position of each hour is its day's offset (the number of examples on
    earlier days) plus its rank inside the day.  Day counts form a table of
    one row per UTC day, so the running sum over them is tiny whatever the
    data volume; the ranking window holds at most one day's hours.
    """
    dated = examples.withColumn("_day", utc_date("hour"))
    per_day = dated.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "_day",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    within_day = Window.partitionBy("_day").orderBy("hour")
    positioned = dated.join(offsets, "_day").withColumn("_position", F.col("_before") + F.row_number().over(within_day))
    cutoff = F.floor(F.col("_total") * F.lit(fraction))
    return positioned.withColumn("is_train", F.col("_position") <= cutoff).drop("_day", "_before", "_total", "_position")


def _model(features: Sequence[str], regParam: float = 0.01, **settings: str) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="label", regParam=regParam, elasticNetParam=0.0, **settings),
        ]
    )


def forecast(examples: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit on the training hours and predict the held-out ones.

    Returns ``hour``, ``actual_mw``, ``predicted_mw`` for the held-out hours.
    Predictions are clipped at zero (a wind fleet does not consume power).
    The examples are written once, since fitting reads them several times.
    """
    split = written(split_by_time(examples, fraction), "wind-examples")
    train = split.filter(F.col("is_train"))
    test = split.filter(~F.col("is_train"))
    fitted = _model([*SPEED_FEATURES, *WEATHER_FEATURES]).fit(train)
    predicted = fitted.transform(test)
    return predicted.select(
        "hour",
        F.col("label").alias("actual_mw"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_mw"),
    )


def price_examples(mart: DataFrame) -> DataFrame:
    """Priced hours with ``label`` and features from a day or more earlier; a feature without a value is NULL.

    Every hour of the mart hands its values on to the later hours that may use
    them, and one grouping gathers them.  The features are the price 24, 48 and
    168 hours before, means over the latest day known, and the local hour and
    weekday.
    """
    known = {
        "price": F.col("average_price_eur_mwh"), "wind": F.col("wind_production_mw"), "consumption": F.col("total_consumption_mw"),
        "speed": F.col("wind_speed_ms"), "temperature": F.col("temp_c"),
    }
    lags = F.concat(F.sequence(F.lit(DAY_AHEAD), F.lit(2 * DAY_AHEAD)), F.array(F.lit(7 * DAY_AHEAD)))
    handed = mart.select("hour", *[c.alias(n) for n, c in known.items()], F.explode(lags).alias("lag"))
    at = lambda lag: F.max(F.when(F.col("lag") == lag, F.col("price")))
    mean = lambda name: F.avg(F.when(F.col("lag") < 2 * DAY_AHEAD, F.col(name)))
    later = F.timestamp_add("HOUR", "lag", "hour").alias("hour")
    earlier = handed.groupBy(later).agg(
        *[at(lag).alias(f"price_{lag}h") for lag in (DAY_AHEAD, 2 * DAY_AHEAD, 7 * DAY_AHEAD)], *[mean(n).alias(f"mean_{n}") for n in known]
    )
    local = local_time("hour")
    angle = F.hour(local) * F.lit(math.pi / 12)
    clock: dict[str, Column] = {
        "hour_sin": F.sin(angle), "hour_cos": F.cos(angle), "half_sin": F.sin(2 * angle), "half_cos": F.cos(2 * angle),
        "weekend": (F.weekday(local) >= 5).cast("double"),
    }
    priced = mart.filter("average_price_eur_mwh IS NOT NULL").select("hour", F.col("average_price_eur_mwh").alias("label"), *[c.alias(n) for n, c in clock.items()])
    return priced.join(earlier, "hour", "left")


def price_forecast(mart: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit on the earliest priced hours and predict the rest a day ahead.

    Returns ``hour``, ``actual_eur_mwh`` and ``predicted_eur_mwh``, or no rows
    without training hours.  A missing feature takes its mean over the training
    hours.  The first guess lies half way between the mean price and the price a
    day earlier, which is hard to beat on few hours.  The model learns what to
    add to it, with a strong penalty, and with Huber loss because single hours
    can cost ten times the usual price.
    """
    split = written(split_by_time(price_examples(mart), fraction), "price-examples")
    features = [c for c in split.columns if c not in ("hour", "label", "is_train")]
    means = split.filter("is_train").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in ("label", *features)]).first()
    if not means.n:
        return split.limit(0).select("hour", F.col("label").alias("actual_eur_mwh"), F.col("label").alias("predicted_eur_mwh"))
    guess = (F.lit(means.label) + F.coalesce(f"price_{DAY_AHEAD}h", F.lit(means.label))) / 2
    missed = F.col("price") - F.col("guess")
    guessed = split.withColumnRenamed("label", "price").withColumn("guess", guess)
    unit = guessed.filter("is_train").agg(F.percentile_approx(F.abs(missed), 0.5)).first()[0] or 1.0
    filled = guessed.withColumn("label", missed / unit).fillna({c: means[c] if means[c] is not None else 0.0 for c in features})
    fitted = _model(features, loss="huber", regParam=PRICE_PENALTY).fit(filled.filter("is_train"))
    predicted = F.col("guess") + F.col("prediction") * unit
    return fitted.transform(filled.filter("NOT is_train")).select("hour", F.col("price").alias("actual_eur_mwh"), predicted.alias("predicted_eur_mwh"))
