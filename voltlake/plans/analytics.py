"""Analytics and dimensions over the stored tables and the hourly mart.

Facts at finer grain than the mart (per grid dataset, per weather
parameter), calendar gaps, dimension summaries, daily price statistics,
forecast accuracy, capacity-weighted wind and measure correlations.

Every job is a DataFrame plan.  Where a job needs every hour of a span
(calendars, gap lists), the span comes from a one-row aggregate and the
hours are generated with ``sequence``; the number of hours grows with the
length of the span (8,760 a year), not with the data volume.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.timecols import hour_floor, hours_between, local_time, utc_date, utc_offset_hours
from voltlake.plans import models
from voltlake.vocabulary import LOCAL_ZONE, SERIES_BY_DATASET, SERIES_COLUMNS, WEATHER_MEASURES

MART_MEASURES = ("average_price_eur_mwh", *SERIES_COLUMNS.values(), *WEATHER_MEASURES.values())


def fact_generation_by_dataset(generation: DataFrame) -> DataFrame:
    """Hourly mean MW and interval count per grid dataset, labelled or not."""
    return generation.groupBy(
        F.col("dataset_id").cast("int").alias("dataset_id"), hour_floor("start_time").alias("generation_hour")
    ).agg(F.avg("value").alias("average_mw"), F.count(F.lit(1)).alias("intervals"))


def fact_weather_long(weather: DataFrame) -> DataFrame:
    """Hourly mean and reading count of every observed parameter per station."""
    return weather.groupBy(
        F.col("station_id").cast("bigint").alias("station_id"),
        "parameter_name",
        hour_floor("time").alias("observed_hour"),
    ).agg(F.avg("parameter_value").alias("average_value"), F.count(F.lit(1)).alias("readings"))


def _hour_span(times: DataFrame, column: str, *groups: str) -> DataFrame:
    """Every UTC hour between the first and last hour of ``column`` (per group)."""
    bounds = times.groupBy(*groups).agg(
        hour_floor(F.min(column)).alias("_first"), hour_floor(F.max(column)).alias("_last")
    )
    return bounds.select(*groups, F.explode(hours_between("_first", "_last")).alias("hour"))


def missing_price_hours(prices: DataFrame) -> DataFrame:
    """UTC hours inside the stored price range that hold no price row."""
    present = prices.select(hour_floor("time").alias("hour")).distinct()
    return _hour_span(prices, "time").join(present, "hour", "left_anti")


def generation_gaps(generation: DataFrame, labels: dict[int, str] = SERIES_BY_DATASET) -> DataFrame:
    """Hours in which a known series has no interval, between its first and last hour."""
    labelled = generation.filter(F.col("dataset_id").isin(list(labels))).select(
        models.series_label("dataset_id", labels).alias("series"), "start_time"
    )
    present = labelled.select("series", hour_floor("start_time").alias("hour")).distinct()
    return _hour_span(labelled, "start_time", "series").join(present, ["series", "hour"], "left_anti")


def series_summary(generation: DataFrame, labels: dict[int, str] = SERIES_BY_DATASET) -> DataFrame:
    """Series dimension: label, covered range, interval count and NULL values per dataset."""
    per_dataset = generation.groupBy(F.col("dataset_id").cast("int").alias("dataset_id")).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    return per_dataset.select(
        "dataset_id",
        models.series_label("dataset_id", labels).alias("series"),
        "first_start",
        "last_start",
        "intervals",
        "null_values",
    )


def station_summary(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Station dimension: listed stations with the span and volume of their observations."""
    observed = weather.groupBy(F.col("station_id").cast("bigint").alias("station_id")).agg(
        F.min("time").alias("first_observed"),
        F.max("time").alias("last_observed"),
        F.count("parameter_value").alias("observations"),
    )
    listed = stations.select(
        F.col("station_id").cast("bigint").alias("station_id"), "station_name", "wind_capacity_mw"
    )
    return listed.join(observed, "station_id", "left").select(
        "station_id",
        "station_name",
        "wind_capacity_mw",
        "first_observed",
        "last_observed",
        F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
    )


def hour_calendar(prices: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hour dimension over the stored price range: local time, date, offset and whether priced."""
    present = prices.select(hour_floor("time").alias("hour")).distinct().withColumn("_priced", F.lit(True))
    hours = _hour_span(prices, "time").join(present, "hour", "left")
    local = local_time("hour", zone)
    return hours.select(
        "hour",
        local.alias("local_time"),
        F.to_date(local).alias("local_date"),
        utc_offset_hours("hour", zone).alias("utc_offset_hours"),
        F.coalesce(F.col("_priced"), F.lit(False)).alias("has_price"),
    )


def daily_local_price_stats(stg_prices: DataFrame) -> DataFrame:
    """Price statistics per local calendar day (23, 24 or 25 hours long)."""
    return stg_prices.groupBy(F.to_date("price_at_local").alias("local_date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_distinct(hour_floor("price_at")).alias("hours"),
        F.min("price_eur_mwh").alias("min_price"),
        F.max("price_eur_mwh").alias("max_price"),
        F.avg("price_eur_mwh").alias("mean_price"),
    )


def wind_forecast_error_daily(generation_pivot: DataFrame) -> DataFrame:
    """Daily mean and mean absolute error of the wind forecast against measured output."""
    both = generation_pivot.filter(F.col("wind_forecast_mw").isNotNull() & F.col("wind_production_mw").isNotNull())
    error = F.col("wind_forecast_mw") - F.col("wind_production_mw")
    return both.groupBy(utc_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(error).alias("mean_error_mw"),
        F.avg(F.abs(error)).alias("mean_abs_error_mw"),
    )


def capacity_weighted_wind_speed(fact_weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly wind speed weighted by the wind capacity each station stands for.

    Only stations with a positive capacity and a speed in the hour count.
    The station table is one row per station; the join is left to adaptive
    execution, which broadcasts it when its measured size is small.
    """
    capacity = stations.filter(F.col("wind_capacity_mw") > 0).select(
        F.col("station_id").cast("bigint").alias("station_id"), F.col("wind_capacity_mw").alias("_capacity")
    )
    speeds = fact_weather.filter(F.col("wind_speed_ms").isNotNull()).select("station_id", "observed_hour", "wind_speed_ms")
    counted = speeds.join(capacity, "station_id")
    per_hour = counted.groupBy(F.col("observed_hour").alias("hour")).agg(
        F.sum(F.col("_capacity") * F.col("wind_speed_ms")).alias("_weighted"),
        F.sum("_capacity").alias("capacity_mw"),
        F.count(F.lit(1)).alias("stations"),
    )
    return per_hour.select("hour", (F.col("_weighted") / F.col("capacity_mw")).alias("wind_speed_ms"), "capacity_mw", "stations")


def price_weather_correlation(mart: DataFrame, measures: tuple[str, ...] = MART_MEASURES) -> DataFrame:
    """Pearson correlation of every pair of mart measures, in one pass over the mart.

    Each pair uses only hours where both measures are present.  A pair with
    fewer than two such hours, or a measure constant over them, has NULL.
    """
    values = mart.select(*[F.col(m).cast("double").alias(m) for m in measures])
    # An hour without any measure changes no sum, and makes every pair appear even for an empty mart.
    blank = mart.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(m) for m in measures])
    pairs = F.array(
        *[
            F.struct(F.lit(x).alias("column_x"), F.lit(y).alias("column_y"), F.col(x).alias("x"), F.col(y).alias("y"))
            for x, y in combinations(measures, 2)
        ]
    )
    sums = values.unionByName(blank).select(F.inline(pairs)).groupBy("column_x", "column_y").agg(
        F.regr_count("y", "x").alias("pairs"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return sums.select(
        "column_x",
        "column_y",
        F.col("pairs").cast("bigint").alias("pairs"),
        F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("pearson"),
    )


def wind_capture_price(fact_price: DataFrame, generation_pivot: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """What wind power earned and consumption cost per MWh and local month, beside the plain mean price.

    Only hours with a price, wind production and consumption count, so that the three
    prices can be compared.
    """
    price, wind, consumption = (F.col(c) for c in ("average_price_eur_mwh", "wind_production_mw", "total_consumption_mw"))
    hours = fact_price.withColumnRenamed("price_hour", "hour").join(generation_pivot, "hour").filter(
        price.isNotNull() & wind.isNotNull() & consumption.isNotNull()
    )

    def weighted(weight: F.Column) -> F.Column:
        return F.sum(price * weight) / F.nullif(F.sum(weight), F.lit(0.0))

    return hours.groupBy(F.trunc(local_time("hour", zone), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(price).alias("base_price_eur_mwh"),
        weighted(wind).alias("wind_price_eur_mwh"),
        weighted(consumption).alias("consumption_price_eur_mwh"),
    )


def low_price_episodes(prices: DataFrame, generation_pivot: DataFrame) -> DataFrame:
    """Unbroken runs of hours whose prices are all at or below zero, with the wind output during each.

    The runs are found over hours, of which a century has under a million, so one task
    can order them.
    """
    hourly = prices.filter("price IS NOT NULL").groupBy(hour_floor("time").alias("hour")).agg(
        F.min("price").alias("lowest"), F.max("price").alias("highest"), F.avg("price").alias("mean")
    )
    place = F.row_number().over(Window.orderBy("hour"))
    # Consecutive hours keep the same distance to their place in the order.
    runs = hourly.filter("highest <= 0").withColumn("run", F.unix_seconds("hour") - 3600 * place)
    return runs.join(generation_pivot.select("hour", "wind_production_mw"), "hour", "left").groupBy("run").agg(
        F.min("hour").alias("start_hour"),
        F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.min("lowest").alias("min_price_eur_mwh"),
        F.avg("mean").alias("mean_price_eur_mwh"),
        F.avg("wind_production_mw").alias("wind_production_mw"),
    ).drop("run")
