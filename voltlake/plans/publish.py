"""Publishing the models: silver as views, gold as fully rebuilt Parquet tables.

A build publishes the three silver models as temporary views, overwrites the
three facts, then builds the mart from the facts just written and
overwrites it too.  Reading the facts back for the mart cuts the lineage, so
a lost executor during the mart stage recomputes from the written facts,
not from the raw tables.  Rebuilding on unchanged inputs writes identical
tables; a rebuild replaces, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import quality
from voltlake.plans import models
from voltlake.vocabulary import SERIES_COLUMNS

SILVER = ("stg_prices", "stg_generation", "stg_weather")
FACTS = ("fact_price", "fact_generation", "fact_weather")
MODELS = SILVER + FACTS + ("mart_hourly",)

# The declared tests of the silver models.
DECLARED_CHECKS = (
    quality.not_null("stg_prices", "price_at"),
    quality.unique("stg_prices", "price_at"),
    quality.not_null("stg_prices", "price_at_local"),
    quality.not_null("stg_prices", "price_eur_mwh"),
    quality.not_null("stg_weather", "station_id"),
    quality.not_null("stg_weather", "observed_at"),
    quality.not_null("stg_weather", "observed_at_local"),
    quality.not_null("stg_generation", "series"),
    quality.accepted_values("stg_generation", "series", tuple(SERIES_COLUMNS)),
    quality.not_null("stg_generation", "generation_start"),
    quality.not_null("stg_generation", "generation_start_local"),
    quality.not_null("stg_generation", "value_mw"),
)


def pivot_fact_generation(fact: DataFrame) -> DataFrame:
    """Pivot written ``fact_generation`` rows to one column per known series."""
    return fact.groupBy(F.col("generation_hour").alias("hour")).agg(
        *[
            F.max(F.when(F.col("series") == F.lit(series), F.col("average_mw"))).alias(column)
            for series, column in SERIES_COLUMNS.items()
        ]
    )


def quality_report(prices: DataFrame, generation: DataFrame, weather: DataFrame) -> DataFrame:
    """The twelve declared tests on the silver models, with failure counts."""
    silver = {
        "stg_prices": models.stg_prices(prices),
        "stg_generation": models.stg_generation(generation),
        "stg_weather": models.stg_weather(weather),
    }
    return quality.run_checks(silver, list(DECLARED_CHECKS))


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_gold(
    spark: SparkSession,
    prices: DataFrame,
    generation: DataFrame,
    weather: DataFrame,
    target: str | None = None,
) -> DataFrame:
    """Build every model and report its row count.

    With ``target`` the facts and the mart are written as Parquet tables
    ``<target>/<model>`` (overwritten), the mart from the written facts; the
    counts are then read from the written tables.  Without it the counts are
    computed from the plans and nothing is written.
    """
    built = models.gold_from_raw(prices, generation, weather)
    for name in SILVER:
        built[name].createOrReplaceTempView(name)
    if target is None:
        return _counts({name: built[name] for name in MODELS})
    target = target.rstrip("/")
    for name in FACTS:
        built[name].write.mode("overwrite").parquet(f"{target}/{name}")
    facts = {name: spark.read.parquet(f"{target}/{name}") for name in FACTS}
    mart = models.mart_hourly(
        facts["fact_price"],
        pivot_fact_generation(facts["fact_generation"]),
        models.weather_across_stations(facts["fact_weather"]),
    )
    mart.write.mode("overwrite").parquet(f"{target}/mart_hourly")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in FACTS + ("mart_hourly",)}
    return _counts({**{name: built[name] for name in SILVER}, **written})
