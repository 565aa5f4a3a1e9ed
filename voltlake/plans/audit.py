"""Check the stored raw tables against the archive, and how soon values get there.

Both jobs bring the rows of all feeds into one shape: ``source``, ``entity_id``
(dataset or station), ``name`` (weather parameter), ``time`` and ``value``.
Everything is aggregated by key and value before keys are compared, so a key
that very many payloads repeat costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.timecols import MICROS_PER_HOUR, utc_date
from voltlake.plans import ingest
from voltlake.session import written
from voltlake.vocabulary import SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

KEYS = ("source", "entity_id", "name", "time")


def _same_shape(prices: DataFrame, generation: DataFrame, weather: DataFrame, *more: str) -> DataFrame:
    """Rows of the three feeds, stored or shredded, under common names; ``more`` are columns to keep."""

    def shaped(rows: DataFrame, source: str, entity: Column, name: Column, time: str, value: str) -> DataFrame:
        columns = {"entity_id": entity.cast("bigint"), "name": name.cast("string"), "time": F.col(time), "value": F.col(value)}
        return rows.select(F.lit(source).alias("source"), *[c.alias(n) for n, c in columns.items()], *more)

    feeds = [
        shaped(prices, SOURCE_PRICES, F.lit(None), F.lit(None), "time", "price"),
        shaped(generation, SOURCE_GRID, F.col("dataset_id"), F.lit(None), "start_time", "value"),
        shaped(weather, SOURCE_WEATHER, F.col("station_id"), F.col("parameter_name"), "time", "parameter_value"),
    ]
    return reduce(DataFrame.unionByName, feeds)


def _archived(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """Every row that usable payloads yield, repeats included, with its ``fetched_at``."""
    return _same_shape(
        ingest.price_slots(price_documents), ingest.generation_records(grid_pages), ingest.weather_rows(weather_documents), "fetched_at"
    )


def reconcile_raw_tables(
    price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame, prices: DataFrame, generation: DataFrame, weather: DataFrame
) -> DataFrame:
    """Per source and UTC day, how the stored keys compare with the archive.

    ``confirmed`` keys have their stored value in some usable payload,
    ``contradicted`` ones only other values, and ``untraceable`` ones none at
    all; ``not_loaded`` counts archived keys that are not stored.  A missing
    value equals a missing value.
    """
    archived = _archived(price_documents, grid_pages, weather_documents).select(*KEYS, "value", F.lit(False).alias("stored"))
    kept = _same_shape(prices, generation, weather).withColumn("stored", F.lit(True))
    per_value = archived.unionByName(kept).groupBy(*KEYS, "value").agg(F.bool_or("stored").alias("stored"), F.bool_or(~F.col("stored")).alias("archived"))
    per_key = per_value.groupBy(*KEYS).agg(
        F.bool_or("stored").alias("stored"), F.bool_or("archived").alias("archived"), F.bool_or(F.col("stored") & F.col("archived")).alias("equal")
    )
    return per_key.groupBy("source", utc_date("time").alias("day")).agg(
        F.count_if("stored").alias("stored"),
        F.count_if("equal").alias("confirmed"),
        F.count_if(F.col("stored") & F.col("archived") & ~F.col("equal")).alias("contradicted"),
        F.count_if(F.col("stored") & ~F.col("archived")).alias("untraceable"),
        F.count_if(~F.col("stored")).alias("not_loaded"),
    )


def arrival_delay(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """Per source and dataset or station, how long after its time a value is first archived.

    ``median_delay_s`` and ``p95_delay_s`` are delays that occur: the smallest
    that half, or 95%, of the keys do not exceed.  They are exact at any size.
    Keys are counted by delay and by whole hour of delay; running totals over
    the hours, of which there are few, tell in which hour each quantile lies,
    and only the delays of that hour are put in order.
    """
    group = ["source", "entity_id"]
    first = _archived(price_documents, grid_pages, weather_documents).groupBy(*KEYS).agg(F.min("fetched_at").alias("fetched_at"))
    delay = F.unix_micros("fetched_at") - F.unix_micros("time")
    counted = first.groupBy(*group, delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    delays = written(counted.withColumn("hours", F.floor(F.col("delay") / MICROS_PER_HOUR)), "delays")

    everything = Window.partitionBy(*group)
    by_hour = delays.groupBy(*group, "hours").agg(F.sum("n").alias("n")).select(
        *group, "hours", "n", F.sum("n").over(everything.orderBy("hours")).alias("upto"), F.sum("n").over(everything).alias("keys")
    )
    # The rank of a quantile is its share of the keys, rounded up.
    ranks = by_hour.select(
        "*", F.posexplode(F.array(F.expr("(keys + 1) div 2"), F.expr("(19 * keys + 19) div 20"))).alias("quantile", "rank")
    ).filter((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n")))
    within = (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")
    wanted = ranks.select(F.col("source").alias("at_source"), F.col("entity_id").alias("at_entity"), F.col("hours").alias("at_hours"), "keys", "quantile", within)
    same = (F.col("source") == F.col("at_source")) & F.col("entity_id").eqNullSafe(F.col("at_entity")) & (F.col("hours") == F.col("at_hours"))
    in_hour = delays.join(wanted, same)
    upto = F.sum("n").over(Window.partitionBy(*group, "quantile").orderBy("delay"))
    reached = F.min(F.when(F.col("upto") >= F.col("rank"), F.col("delay"))) / F.lit(1e6)
    found = in_hour.withColumn("upto", upto).groupBy(*group, "keys", "quantile").agg(reached.alias("delay_s"))
    value = lambda quantile: F.max(F.when(F.col("quantile") == quantile, F.col("delay_s")))
    return found.groupBy(*group, "keys").agg(value(0).alias("median_delay_s"), value(1).alias("p95_delay_s"))
