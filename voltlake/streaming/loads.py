"""Continuous, restartable loads of newly archived payloads into the raw tables.

A streamed raw table is a folder of batch folders::

    <table>/batch_id=-1/   the starting state, copied once
    <table>/batch_id=0/    rows added by micro-batch 0
    <table>/batch_id=1/    ...

Every row carries the arrival (fetch time, payload id, position) that made
it; starting rows carry none.  The table *as loaded* is, per key, the
starting row if there is one, else the earliest-arriving streamed row, which
is exactly what a batch load of all payloads keeps.  Each micro-batch:

1. shreds its payloads with the batch rules and keeps the earliest arrival
   per key inside the batch;
2. looks up only its own keys in the folders of earlier batches;
3. writes the keys that are new, or that arrived earlier than the streamed
   row already held, into its own folder, replacing that folder;
4. writes its unusable payloads to the quarantine, also per batch.

Progress lives in the stream's checkpoint, so a restart resumes after the
last committed batch.  A batch replayed after a crash rewrites its own
folder and reads only earlier folders, so it adds nothing twice.  Because
the merge decides by arrival, not by batch order, the result equals the
batch load whatever the batch boundaries, even when files reach the stream
out of arrival order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

from voltlake import schemas
from voltlake.functions.timecols import hour_floor, utc_date
from voltlake.operators import shred
from voltlake.operators.firstwins import in_span_of
from voltlake.plans import ingest
from voltlake.session import written
from voltlake.sources import tables
from voltlake.vocabulary import SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

BATCH_COLUMN = "batch_id"
STARTING_BATCH = -1


@dataclass(frozen=True)
class Feed:
    """How one archive becomes one keyed raw table."""

    table: str
    source: str
    archive: str
    archive_schema: StructType
    payload_id: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    values: tuple[str, ...]
    time: str
    parse: Callable[[DataFrame], DataFrame]
    explode: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.values

    def rows(self, payloads: DataFrame) -> DataFrame:
        """Rows of the usable payloads, with their arrival columns."""
        return self.explode(self.parse(payloads))


FEEDS: dict[str, Feed] = {
    "prices": Feed(
        "prices", SOURCE_PRICES, "price_documents", schemas.PRICE_DOCUMENTS, "doc_id",
        ingest.PRICE_KEYS, ingest.PRICE_ORDER, ("price",), "time",
        shred.parse_price_documents, shred.expand_price_blocks,
    ),
    "generation": Feed(
        "generation", SOURCE_GRID, "grid_pages", schemas.GRID_PAGES, "page_id",
        ingest.GENERATION_KEYS, ingest.GENERATION_ORDER, ("end_time", "value"), "start_time",
        shred.parse_grid_pages, shred.grid_records,
    ),
    "weather": Feed(
        "weather", SOURCE_WEATHER, "weather_documents", schemas.WEATHER_DOCUMENTS, "doc_id",
        ingest.WEATHER_KEYS, ingest.WEATHER_ORDER, ("parameter_value",), "time",
        shred.parse_weather_documents, shred.weather_observations,
    ),
}


# ---------------------------------------------------------------- table layout


def _arrival(feed: Feed) -> F.Column:
    return F.struct(*[F.col(c) for c in feed.order])


def _arrival_type(spark: SparkSession, feed: Feed) -> str:
    empty = spark.createDataFrame([], feed.archive_schema)
    return feed.rows(empty).select(_arrival(feed).alias("a")).schema["a"].dataType.simpleString()


def _batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{BATCH_COLUMN}={batch_id}"


def _read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.option("basePath", table_path).parquet(table_path)


def seed(spark: SparkSession, feed: Feed, starting: DataFrame, table_path: str) -> None:
    """Copy the starting state into the table once; later calls leave it alone."""
    target = _batch_path(table_path, STARTING_BATCH)
    if tables.path_exists(spark, f"{target}/_SUCCESS"):
        return
    rows = starting.select(
        *[F.col(c) for c in feed.columns], F.lit(None).cast(_arrival_type(spark, feed)).alias("_arrival")
    )
    rows.write.mode("overwrite").parquet(target)


def current(
    spark: SparkSession, feed: Feed, table_path: str, where: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The raw table as loaded so far: one row per key, starting rows first.

    ``where`` may narrow the stored rows before they are combined, for
    example to a time range; it must select whole keys.
    """
    batches = _read_batches(spark, table_path)
    if where is not None:
        batches = where(batches)
    ranked = F.struct(
        F.col("_arrival").isNotNull().alias("streamed"), F.col("_arrival"), *[F.col(c) for c in feed.values]
    )
    best = batches.groupBy(*feed.keys).agg(F.min(ranked).alias("_best"))
    return best.select(*feed.keys, *[F.col(f"_best.{c}").alias(c) for c in feed.values])


def quarantine_rows(feed: Feed, parsed: DataFrame) -> DataFrame:
    """Unusable payloads of a parsed batch with the first failing reason."""
    return parsed.filter(~F.col("usable")).select(
        F.lit(feed.source).alias("source"),
        F.col(feed.payload_id).alias("payload_id"),
        "request_id",
        "fetched_at",
        "reason",
    )


def load_batch(
    spark: SparkSession, feed: Feed, payloads: DataFrame, batch_id: int, table_path: str, quarantine_path: str
) -> list[dt.date]:
    """Apply one micro-batch of payloads to the table; safe to repeat for the same batch.

    Returns the UTC dates of every row the batch shreds to, new keys or not
    (a handful of dates per batch), so dependent tables can be refreshed.
    The batch's payloads are parsed once, and written to the shared folder for the
    rows and the quarantine; its rows per key are kept for the duration of the call.
    """
    parsed = written(feed.parse(shred.spread_payloads(payloads, feed.payload_id)), f"parsed-{feed.table}")
    arrivals = feed.explode(parsed).select(*feed.columns, _arrival(feed).alias("_arrival"))
    first = arrivals.groupBy(*feed.keys).agg(
        F.min(F.struct(F.col("_arrival"), *[F.col(c) for c in feed.values])).alias("_first"),
        F.min(utc_date(hour_floor(feed.time))).alias("_date"),
    )
    # The batch's rows, one per key, are kept for the merge and the dates;
    # they are flat and far smaller than the parsed payloads.
    first = first.select(
        *feed.keys,
        *[F.col(f"_first.{c}").alias(c) for c in feed.values],
        F.col("_first._arrival").alias("_arrival"),
        "_date",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = _read_batches(spark, table_path).filter(F.col(BATCH_COLUMN) < F.lit(batch_id))
        # Only this batch's keys are looked up, within the span of its times; the
        # semi-join keeps the rest out of the aggregation and the shuffle.
        held = (
            in_span_of(earlier, first, feed.time).join(first.select(*feed.keys), list(feed.keys), "left_semi")
            .groupBy(*feed.keys)
            .agg(F.min(F.struct(F.col("_arrival").isNotNull().alias("streamed"), F.col("_arrival"))).alias("_held"))
        )
        merged = first.join(held, list(feed.keys), "left")
        wins = F.col("_held").isNull() | (F.col("_held.streamed") & (F.col("_arrival") < F.col("_held._arrival")))
        added = merged.filter(wins).select(*feed.columns, "_arrival")
        added.write.mode("overwrite").parquet(_batch_path(table_path, batch_id))
        quarantine_rows(feed, parsed).write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))
        return [r["_date"] for r in first.select("_date").distinct().collect()]
    finally:
        first.unpersist()


# ---------------------------------------------------------------- running


@dataclass(frozen=True)
class StreamLocations:
    """Where one streamed load keeps its table, quarantine and checkpoint."""

    table: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str) -> StreamLocations:
        root = root.rstrip("/")
        return cls(f"{root}/tables/{name}", f"{root}/quarantine/{name}", f"{root}/checkpoints/{name}")


def archive_stream(spark: SparkSession, feed: Feed, location: str, files_per_batch: int | None = None) -> DataFrame:
    """The archive at ``location`` (a folder of Parquet files) read as a stream of payload rows."""
    reader = spark.readStream.schema(feed.archive_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location).select(*feed.archive_schema.fieldNames())


def start_load(
    spark: SparkSession,
    feed: Feed,
    payloads: DataFrame,
    starting: DataFrame,
    where: StreamLocations,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streamed load of ``payloads`` (a streaming DataFrame) into the table.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running, one micro-batch per trigger.
    """
    seed(spark, feed, starting, where.table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch.sparkSession, feed, batch, batch_id, where.table, where.quarantine)

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", where.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(f"load_{feed.table}").start()


def location_key(folder: str) -> str:
    """A short stable name for an archive folder, so each keeps its own stream state."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


def run_to_end(
    spark: SparkSession, feed: Feed, payloads: DataFrame, starting: DataFrame, where: StreamLocations
) -> DataFrame:
    """Load everything available, wait for it, and return the table as loaded."""
    start_load(spark, feed, payloads, starting, where).awaitTermination()
    return current(spark, feed, where.table)
