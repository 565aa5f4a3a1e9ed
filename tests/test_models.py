"""Silver and gold models against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from voltlake import jobs
from voltlake.plans import models

MODEL_JOBS = [
    "stg_prices", "stg_generation", "stg_weather", "fact_price", "fact_generation",
    "fact_weather", "pivot_generation", "weather_across_stations", "mart_hourly",
]


def _ts(h, m=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)


def test_mart_golden_case(spark):
    """Hand-worked case: two stations, labelled and unlabelled datasets, a NULL reading."""
    prices = spark.createDataFrame(
        [(_ts(0, 15 * i), float(p)) for i, p in enumerate([10, 10, 20, 20, 20, -4, -4, -4])],
        "time timestamp, price double",
    )
    generation = spark.createDataFrame(
        [
            (75, _ts(0), _ts(0, 3), 100.0),
            (75, _ts(0, 45), _ts(1, 15), 200.0),
            (193, _ts(0), _ts(0, 3), 9000.0),
            (245, _ts(2), _ts(2, 15), 500.0),
            (998, _ts(1), _ts(1, 3), 1.0),
            (999, _ts(1), _ts(1, 3), 3.0),
        ],
        "dataset_id int, start_time timestamp, end_time timestamp, value double",
    )
    weather = spark.createDataFrame(
        [
            (100971, _ts(0), "TA_PT1H_AVG", -2.0),
            (100971, _ts(0, 30), "TA_PT1H_AVG", -4.0),
            (100968, _ts(0), "TA_PT1H_AVG", -9.0),
            (100971, _ts(0), "WS_PT1H_AVG", 5.0),
            (100968, _ts(0), "WS_PT1H_AVG", None),
            (100971, _ts(0), "WS_PT1H_MAX", 8.0),
            (100968, _ts(0), "WS_PT1H_MAX", 12.0),
            (100971, _ts(0), "WD_PT1H_AVG", 350.0),
            (100968, _ts(0), "WD_PT1H_AVG", 10.0),
            (100968, _ts(1), "RH_PT1H_AVG", 90.0),
        ],
        "station_id bigint, time timestamp, parameter_name string, parameter_value double",
    )
    gold = models.gold_from_raw(prices, generation, weather)
    mart = {r.hour: tuple(r)[1:] for r in gold["mart_hourly"].collect()}
    assert mart == {
        _ts(0): (15.0, 150.0, 9000.0, None, -6.0, 5.0, 10.0, 180.0),
        _ts(1): (2.0, None, None, None, None, None, None, None),
    }
    assert gold["stg_weather"].count() == 4
    assert gold["stg_weather"].filter(F.col("temp_c").isNull() & F.col("wind_speed_ms").isNull()).count() == 1
    fg = {(r.series, r.generation_hour): r.average_mw for r in gold["fact_generation"].collect()}
    assert fg[(None, _ts(1))] == 2.0 and len(fg) == 4


def test_local_time_around_daylight_saving(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 0),), (dt.datetime(2024, 3, 31, 1),), (dt.datetime(2024, 10, 27, 0),), (dt.datetime(2024, 10, 27, 1),)],
        "time timestamp",
    ).withColumn("price", F.lit(1.0))
    got = sorted((r.price_at, r.price_at_local) for r in models.stg_prices(rows).collect())
    assert [g[1] for g in got] == [
        dt.datetime(2024, 3, 31, 2), dt.datetime(2024, 3, 31, 4),
        dt.datetime(2024, 10, 27, 3), dt.datetime(2024, 10, 27, 3),
    ]
    assert models.fact_price(models.stg_prices(rows)).count() == 4


def test_hour_buckets_ignore_session_zone(spark, sf01):
    expected = sorted(tuple(r) for r in jobs.fact_price(spark, sf01).select(F.unix_micros("price_hour"), "average_price_eur_mwh").collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        fp = models.fact_price(models.stg_prices(spark.read.parquet(f"{sf01}/prices.parquet")))
        got = sorted(tuple(r) for r in fp.select(F.unix_micros("price_hour"), "average_price_eur_mwh").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
