"""Analytics, dimensions and quality checks against their reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, spark_rows
from voltlake import jobs
from voltlake.plans import publish, reference_sql
from voltlake.sources import tables

ANALYTICS = [
    "fact_generation_by_dataset", "fact_weather_long", "missing_price_hours", "generation_gaps",
    "series_summary", "station_summary", "hour_calendar", "daily_local_price_stats",
    "wind_forecast_error_daily", "capacity_weighted_wind_speed", "price_weather_correlation", "wind_capture_price", "low_price_episodes",
    "quality_report",
]


@pytest.mark.parametrize("name", ANALYTICS)
@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(getattr(jobs, name)(spark, folder), reference_sql.statement(name), folder)


def test_correlation_has_every_pair_once(spark, sf001):
    rows = jobs.price_weather_correlation(spark, sf001).collect()
    assert len(rows) == 28
    assert len({(r.column_x, r.column_y) for r in rows}) == 28


def test_quality_checks_catch_seeded_faults(spark):
    """Faults that cannot come through the keyed tables are seeded straight into silver rows."""
    import datetime as dt

    from voltlake.operators import quality

    t = dt.datetime(2024, 1, 1)
    silver = {
        "stg_prices": spark.createDataFrame([(t, t, 1.0), (t, t, 2.0), (None, None, None)], "price_at timestamp, price_at_local timestamp_ntz, price_eur_mwh double"),
        "stg_generation": spark.createDataFrame(
            [("wind_production",), ("Wind_Production",), ("Wind_Production",), ("solar",), (None,)], "series string"
        ),
    }
    checks = [
        quality.unique("stg_prices", "price_at"),
        quality.not_null("stg_prices", "price_eur_mwh"),
        quality.accepted_values("stg_generation", "series", ["wind_production", "total_consumption", "wind_forecast"]),
        quality.not_null("stg_generation", "series"),
    ]
    got = {(r.model, r.column_name, r.test): (r.failures, r.passed) for r in quality.run_checks(silver, checks).collect()}
    assert got == {
        ("stg_prices", "price_at", "unique"): (1, False),
        ("stg_prices", "price_eur_mwh", "not_null"): (1, False),
        ("stg_generation", "series", "accepted_values"): (2, False),
        ("stg_generation", "series", "not_null"): (1, False),
    }


def test_build_gold_writes_and_replaces(spark, sf001):
    target = tempfile.mkdtemp(prefix="gold-")
    args = (tables.prices(spark, sf001), tables.generation(spark, sf001), tables.weather(spark, sf001))
    first = {r.model: r.rows for r in publish.build_gold(spark, *args, target=target).collect()}
    assert set(first) == set(publish.MODELS)
    again = {r.model: r.rows for r in publish.build_gold(spark, *args, target=target).collect()}
    assert again == first
    written = spark.read.parquet(os.path.join(target, "mart_hourly"))
    assert_same_rows(spark_rows(written), spark_rows(jobs.mart_hourly(spark, sf001)))
    assert first["mart_hourly"] == jobs.mart_hourly(spark, sf001).count()
    assert spark.table("stg_prices").count() == first["stg_prices"]
    assert jobs.build_gold(spark, sf001).filter(F.col("model") == "mart_hourly").first().rows == first["mart_hourly"]
