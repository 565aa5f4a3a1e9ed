"""Silver views and gold hourly tables over the three stored raw tables.

Silver models rename columns, add local wall-clock time, label grid series
and pivot weather parameters.  Gold models bucket everything onto UTC hours
and the mart aligns the feeds on the price spine::

    prices     -> stg_prices     -> fact_price ------+ (spine)
    generation -> stg_generation -> fact_generation -+-> mart_hourly
    weather    -> stg_weather    -> fact_weather ----+

Each function maps DataFrames to a DataFrame, so the whole chain is one
Catalyst plan.  Aggregations use conditional aggregates (one shuffle per
grouping level, with map-side partial aggregation, which keeps a hot
dataset or station from landing whole in one task); the mart joins three
inputs that are each already one row per hour, so they share the hour
partitioning and the joins add no exchange of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.timecols import hour_floor, local_time
from voltlake.vocabulary import LOCAL_ZONE, SERIES_BY_DATASET, SERIES_COLUMNS, WEATHER_MEASURES


def series_label(dataset_id: Column | str, labels: dict[int, str] = SERIES_BY_DATASET) -> Column:
    """Series label of a grid dataset id; NULL for ids without a label."""
    col = F.col(dataset_id) if isinstance(dataset_id, str) else dataset_id
    expr = None
    for ds, label in labels.items():
        expr = F.when(col == F.lit(ds), F.lit(label)) if expr is None else expr.when(col == F.lit(ds), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def stg_prices(prices: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per stored price with its local wall-clock time."""
    return prices.select(
        F.col("time").alias("price_at"),
        local_time("time", zone).alias("price_at_local"),
        F.col("price").cast("double").alias("price_eur_mwh"),
    )


def stg_generation(
    generation: DataFrame,
    zone: str = LOCAL_ZONE,
    labels: dict[int, str] = SERIES_BY_DATASET,
) -> DataFrame:
    """One row per stored grid interval, labelled with its series."""
    return generation.select(
        F.col("dataset_id").cast("int").alias("dataset_id"),
        F.col("start_time").alias("generation_start"),
        local_time("start_time", zone).alias("generation_start_local"),
        F.col("end_time").alias("generation_end"),
        F.col("value").cast("double").alias("value_mw"),
        series_label("dataset_id", labels).alias("series"),
    )


def stg_weather(
    weather: DataFrame,
    zone: str = LOCAL_ZONE,
    measures: dict[str, str] = WEATHER_MEASURES,
) -> DataFrame:
    """Pivot the long observations to one wide row per station and instant.

    An instant keeps its row even when it carries none of the pivoted
    parameters; a parameter that repeats within one instant keeps its largest
    non-NULL value.
    """
    pivoted = weather.groupBy(F.col("station_id").cast("bigint").alias("station_id"), F.col("time")).agg(
        *[
            F.max(F.when(F.col("parameter_name") == F.lit(name), F.col("parameter_value"))).cast("double").alias(column)
            for name, column in measures.items()
        ]
    )
    return pivoted.select(
        "station_id",
        F.col("time").alias("observed_at"),
        local_time("time", zone).alias("observed_at_local"),
        *measures.values(),
    )


def fact_price(stg: DataFrame) -> DataFrame:
    """Mean price per UTC hour; quarter-hour and hourly slots of an hour average together."""
    return stg.groupBy(hour_floor("price_at").alias("price_hour")).agg(
        F.avg("price_eur_mwh").alias("average_price_eur_mwh")
    )


def fact_generation(stg: DataFrame) -> DataFrame:
    """Mean MW per series and UTC hour of interval start; unlabelled ids share the NULL series."""
    return stg.groupBy("series", hour_floor("generation_start").alias("generation_hour")).agg(
        F.avg("value_mw").alias("average_mw")
    )


def fact_weather(stg: DataFrame, measures: dict[str, str] = WEATHER_MEASURES) -> DataFrame:
    """Mean of each wide measure per station and UTC hour (gusts averaged too)."""
    return stg.groupBy("station_id", hour_floor("observed_at").alias("observed_hour")).agg(
        *[F.avg(c).alias(c) for c in measures.values()]
    )


def pivot_generation(stg: DataFrame, columns: dict[str, str] = SERIES_COLUMNS) -> DataFrame:
    """One row per generation hour with one column per known series.

    Equals pivoting ``fact_generation``: a series column is the mean of that
    series' non-NULL values in the hour, and hours whose only intervals are
    unlabelled still get a row.  Averaging conditionally straight from the
    silver rows needs one shuffle instead of two (series-hour, then hour), and
    the partial averages are combined map-side before it.
    """
    return stg.groupBy(hour_floor("generation_start").alias("hour")).agg(
        *[
            F.avg(F.when(F.col("series") == F.lit(series), F.col("value_mw"))).alias(column)
            for series, column in columns.items()
        ]
    )


def weather_across_stations(fact: DataFrame, measures: dict[str, str] = WEATHER_MEASURES) -> DataFrame:
    """Mean of the station hourly means: every station weighs the same in an hour."""
    return fact.groupBy(F.col("observed_hour").alias("hour")).agg(
        *[F.avg(c).alias(c) for c in measures.values()]
    )


def labelled_only(stg: DataFrame, labels: dict[int, str] = SERIES_BY_DATASET) -> DataFrame:
    """Keep the intervals of labelled datasets; the filter reaches the Parquet scan."""
    return stg.filter(F.col("dataset_id").isin(list(labels)))


def mart_hourly(price: DataFrame, generation_pivot: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Align price, generation and weather on the priced UTC hours.

    Price is the spine: hours with no price row are absent, and a missing
    generation or weather hour leaves NULLs.  Every input holds one row per
    hour, so the left joins cannot multiply rows.
    """
    spine = price.select(F.col("price_hour").alias("hour"), "average_price_eur_mwh")
    return (
        spine.join(generation_pivot, "hour", "left")
        .join(weather_hourly, "hour", "left")
        .select(
            "hour",
            "average_price_eur_mwh",
            *SERIES_COLUMNS.values(),
            *WEATHER_MEASURES.values(),
        )
    )


def gold_from_raw(prices: DataFrame, generation: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """All seven models, keyed by model name, built from the three raw tables."""
    sp = stg_prices(prices)
    sg = stg_generation(generation)
    sw = stg_weather(weather)
    fp = fact_price(sp)
    fg = fact_generation(sg)
    fw = fact_weather(sw)
    mart = mart_hourly(fp, pivot_generation(labelled_only(sg)), weather_across_stations(fw))
    return {
        "stg_prices": sp,
        "stg_generation": sg,
        "stg_weather": sw,
        "fact_price": fp,
        "fact_generation": fg,
        "fact_weather": fw,
        "mart_hourly": mart,
    }
