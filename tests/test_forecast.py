"""Wind production forecast: time split and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltlake import jobs
from voltlake.plans import forecast


def test_split_by_time_takes_the_earliest_hours(spark):
    # Made-up hours spread unevenly over three days.
    base = dt.datetime(2024, 3, 30, 20, tzinfo=dt.timezone.utc)
    offsets = [0, 1, 3, 5, 26, 27, 28, 29, 30, 55, 60]
    df = spark.createDataFrame([(base + dt.timedelta(hours=h), float(h)) for h in offsets], "hour timestamp, label double")
    rows = forecast.split_by_time(df).orderBy("hour").collect()
    train = [r["label"] for r in rows if r["is_train"]]
    assert train == [float(h) for h in offsets[: math.floor(len(offsets) * 0.8)]]


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_forecast_beats_training_mean(spark, request, name):
    folder = request.getfixturevalue(name)
    pivot = jobs.pivot_generation(spark, folder).filter(F.col("wind_production_mw").isNotNull())
    examples = pivot.join(jobs.capacity_weighted_wind_speed(spark, folder), "hour").select("hour", "wind_production_mw")
    labelled = sorted((r["hour"], r["wind_production_mw"]) for r in examples.collect())
    k = math.floor(len(labelled) * 0.8)
    train, test = labelled[:k], dict(labelled[k:])
    out = {r["hour"]: r for r in jobs.wind_production_forecast(spark, folder).collect()}
    assert set(out) == set(test)
    assert all(r["predicted_mw"] is not None for r in out.values())
    assert all(out[h]["actual_mw"] == v for h, v in test.items())
    mean = sum(v for _, v in train) / len(train)
    model_mae = sum(abs(r["predicted_mw"] - r["actual_mw"]) for r in out.values()) / len(out)
    baseline_mae = sum(abs(mean - v) for v in test.values()) / len(test)
    assert model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize("name", ["sf001", "sf01", "odd"])
def test_price_forecast_beats_simple_ones(spark, request, name):
    folder = request.getfixturevalue(name)
    prices = {r.hour: r.average_price_eur_mwh for r in jobs.mart_hourly(spark, folder).collect() if r.average_price_eur_mwh is not None}
    hours = sorted(prices)
    train = hours[: math.floor(len(hours) * 0.8)]
    out = {r.hour: r for r in jobs.price_forecast(spark, folder).collect()}
    assert set(out) == set(hours[len(train) :])
    assert all(r.actual_eur_mwh == prices[h] for h, r in out.items())
    mean = sum(prices[h] for h in train) / len(train)
    error = lambda guess: sum(abs(guess(h) - prices[h]) for h in out) / len(out)
    bar = (error(lambda h: mean) + error(lambda h: prices.get(h - dt.timedelta(hours=24), mean))) / 2
    assert error(lambda h: out[h].predicted_eur_mwh) <= bar


def test_price_forecast_uses_only_values_a_day_old(spark):
    # Made-up hours: a changed price must not reach the features of the next 23 hours.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    columns = "hour timestamp, average_price_eur_mwh double, wind_production_mw double, total_consumption_mw double, wind_speed_ms double, temp_c double"
    examples = lambda change: {
        r.hour: r.asDict() for r in forecast.price_examples(
            spark.createDataFrame([(base + dt.timedelta(hours=h), *[float(h) + change * (h == 100)] * 5) for h in range(300)], columns)
        ).drop("label").collect()
    }
    before, after = examples(0), examples(1000)
    changed = sorted(h for h in before if before[h] != after[h])
    assert len(changed) == 26 and changed[0] - changed[24] == -dt.timedelta(hours=24)
    hours = sorted(before)
    assert changed == [*hours[124:149], hours[268]]


def test_price_forecast_without_prices(spark, sf001):
    assert forecast.price_forecast(jobs.mart_hourly(spark, sf001).limit(0)).collect() == []
    assert forecast.price_forecast(jobs.mart_hourly(spark, sf001).limit(1)).collect() == []
