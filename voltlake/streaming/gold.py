"""Keep the facts and the hourly mart current as payloads arrive.

The three archives are read as one stream of payload envelopes.  Each
micro-batch is loaded into the three streamed raw tables (see
:mod:`voltlake.streaming.loads`), then the gold hours the batch touches are
recomputed from the raw tables as loaded and written over the old ones.

Gold tables are Parquet partitioned by the UTC date of their hour and
refreshed with dynamic partition overwrite: a batch rewrites the date
partitions holding the hours it touched, nothing else.  Every gold value is
a function of its own hour's raw rows, so recomputing a date from the raw
tables gives the same rows as a full rebuild would; refreshing a date twice
is harmless, which is what makes a replayed batch or a restart safe.
Raw tables only gain keys, so a refreshed date never loses rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.timecols import hour_floor, utc_date
from voltlake.plans import models, publish
from voltlake.sources import tables
from voltlake.streaming.loads import FEEDS, StreamLocations, current, load_batch, seed

GOLD_MODELS = {
    "fact_price": "price_hour",
    "fact_generation": "generation_hour",
    "fact_weather": "observed_hour",
    "mart_hourly": "hour",
}
PARTITION = "hour_date"
# Time column of each raw table that decides its hour.
RAW_TIME = {"prices": "time", "generation": "start_time", "weather": "time"}


def envelopes(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """The three payload archives (batch or streaming) as one DataFrame of envelopes."""
    prices = price_documents.select(
        F.lit(FEEDS["prices"].source).alias("source"), F.col("doc_id").alias("payload_id"), "request_id",
        F.lit(None).cast("bigint").alias("entity_id"), F.lit(None).cast("int").alias("page"), "fetched_at", "payload",
    )
    grid = grid_pages.select(
        F.lit(FEEDS["generation"].source).alias("source"), F.col("page_id").alias("payload_id"), "request_id",
        F.col("dataset_id").cast("bigint").alias("entity_id"), F.col("page").cast("int").alias("page"), "fetched_at", "payload",
    )
    weather = weather_documents.select(
        F.lit(FEEDS["weather"].source).alias("source"), F.col("doc_id").alias("payload_id"), "request_id",
        F.col("station_id").cast("bigint").alias("entity_id"), F.lit(None).cast("int").alias("page"), "fetched_at", "payload",
    )
    return prices.unionByName(grid).unionByName(weather)


def split_envelopes(batch: DataFrame) -> dict[str, DataFrame]:
    """Per raw table, the batch's payloads in the shape of that table's archive."""

    def of(name: str) -> DataFrame:
        return batch.filter(F.col("source") == F.lit(FEEDS[name].source))

    return {
        "prices": of("prices").select(F.col("payload_id").alias("doc_id"), "request_id", "fetched_at", "payload"),
        "generation": of("generation").select(
            F.col("payload_id").alias("page_id"), "request_id", F.col("entity_id").cast("int").alias("dataset_id"),
            "page", "fetched_at", "payload",
        ),
        "weather": of("weather").select(
            F.col("payload_id").alias("doc_id"), "request_id", F.col("entity_id").alias("station_id"), "fetched_at", "payload"
        ),
    }


def _gold_path(root: str, model: str) -> str:
    return f"{root.rstrip('/')}/{model}"


FACTS = ("fact_price", "fact_generation", "fact_weather")


def _overwrite_dates(rows: DataFrame, path: str, only_present: bool) -> None:
    """Write ``rows`` partitioned by date, one file per date.

    With ``only_present`` only the date partitions present in ``rows`` are
    replaced (dynamic overwrite); otherwise the whole table is replaced,
    which is cheaper when every date is rebuilt anyway.  Gold holds a few
    dozen rows per date and table, so each date is written by one task.
    """
    (
        rows.repartition(PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_present else "static")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def _write_gold(built: dict[str, DataFrame], gold_root: str, dates: list[dt.date] | None = None) -> None:
    """Overwrite the facts' date partitions, then rebuild the mart from the facts just written.

    Reading the written facts back (only the touched dates, by partition
    pruning) keeps the raw tables from being combined a second time for the
    mart and cuts the lineage before the mart stage.
    """
    for model in FACTS:
        rows = built[model].withColumn(PARTITION, utc_date(GOLD_MODELS[model]))
        _overwrite_dates(rows, _gold_path(gold_root, model), dates is not None)
    facts = {}
    for model in FACTS:
        written = built[model].sparkSession.read.parquet(_gold_path(gold_root, model))
        if dates is not None:
            written = written.filter(F.col(PARTITION).isin(sorted(set(dates))))
        facts[model] = written.drop(PARTITION)
    mart = models.mart_hourly(
        facts["fact_price"],
        publish.pivot_fact_generation(facts["fact_generation"]),
        models.weather_across_stations(facts["fact_weather"]),
    )
    rows = mart.withColumn(PARTITION, utc_date(GOLD_MODELS["mart_hourly"]))
    _overwrite_dates(rows, _gold_path(gold_root, "mart_hourly"), dates is not None)


def _raw_tables(spark: SparkSession, table_roots: dict[str, str], days: tuple[dt.date, dt.date] | None = None) -> dict[str, DataFrame]:
    """Raw tables as loaded, optionally only the rows whose hour falls in ``[first, last]`` days."""

    def narrow(name: str):
        if days is None:
            return None
        first, last = days
        start = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        column = F.col(RAW_TIME[name])
        return lambda df: df.filter((column >= F.lit(start)) & (column < F.lit(end)))

    return {name: current(spark, FEEDS[name], path, narrow(name)) for name, path in table_roots.items()}


def build_all(spark: SparkSession, table_roots: dict[str, str], gold_root: str) -> None:
    """Build every gold date from the raw tables (done by the first batch, or at the end when no batch came)."""
    raw = _raw_tables(spark, table_roots)
    _write_gold(models.gold_from_raw(raw["prices"], raw["generation"], raw["weather"]), gold_root)


def refresh_dates(spark: SparkSession, dates: list[dt.date], table_roots: dict[str, str], gold_root: str) -> None:
    """Recompute and overwrite the gold dates a batch touched."""
    if not dates:
        return
    # The date range bounds the scan (row groups outside it are skipped); the
    # list then keeps exactly the touched dates.
    raw = _raw_tables(spark, table_roots, (min(dates), max(dates)))
    kept = {
        name: df.filter(utc_date(hour_floor(RAW_TIME[name])).isin(sorted(set(dates))))
        for name, df in raw.items()
    }
    _write_gold(models.gold_from_raw(kept["prices"], kept["generation"], kept["weather"]), gold_root, dates)


def start_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    starting: dict[str, DataFrame],
    root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: ``payloads`` is a streaming DataFrame of :func:`envelopes`.

    ``starting`` holds the starting raw tables by name.  Raw tables,
    quarantine, gold and checkpoint live under ``root``.
    """
    where = {name: StreamLocations.under(root, name) for name in FEEDS}
    table_roots = {name: where[name].table for name in FEEDS}
    gold_root = f"{root.rstrip('/')}/gold"
    for name, feed in FEEDS.items():
        seed(spark, feed, starting[name], table_roots[name])

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        split = split_envelopes(batch)
        touched: list[dt.date] = []
        for name, feed in FEEDS.items():
            touched += load_batch(session, feed, split[name], batch_id, table_roots[name], where[name].quarantine)
        # The first batch builds every date (it would touch most of them
        # anyway); later batches refresh only the dates they touch.
        if gold_built(session, root):
            refresh_dates(session, touched, table_roots, gold_root)
        else:
            build_all(session, table_roots, gold_root)

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root.rstrip('/')}/checkpoints/gold")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("gold_refresh").start()


def gold_built(spark: SparkSession, root: str) -> bool:
    """Whether the gold tables under ``root`` have been built (the mart is written last)."""
    gold_root = f"{root.rstrip('/')}/gold"
    return tables.path_exists(spark, f"{_gold_path(gold_root, 'mart_hourly')}/_SUCCESS")


def ensure_built(spark: SparkSession, root: str) -> None:
    """Build gold from the raw tables under ``root`` if no batch has built it yet."""
    if not gold_built(spark, root):
        table_roots = {name: StreamLocations.under(root, name).table for name in FEEDS}
        build_all(spark, table_roots, f"{root.rstrip('/')}/gold")


def read_gold(spark: SparkSession, root: str, model: str) -> DataFrame:
    """A gold table as last refreshed, without its partition column."""
    return spark.read.parquet(_gold_path(f"{root.rstrip('/')}/gold", model)).drop(PARTITION)
