"""From archived payloads to the keyed raw tables.

For each feed: parse the archive, judge each payload, shred usable ones into
rows, then keep the earliest-arriving row per key and add only keys the
stored table lacks.  Arrival order is the fetch time, then the payload id,
then the position inside the payload.

All functions map DataFrames to DataFrames; writing is left to
:mod:`voltlake.plans.feeds`, so the same plans serve batch jobs,
streaming micro-batches and checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.timecols import hour_floor, utc_date
from voltlake.operators import firstwins, shred
from voltlake.vocabulary import MAX_PARAMETER_NAME_LENGTH, SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

PRICE_KEYS = ("time",)
GENERATION_KEYS = ("dataset_id", "start_time")
WEATHER_KEYS = ("station_id", "time", "parameter_name")

PRICE_ORDER = ("fetched_at", "doc_id", "period_index", "slot")
GENERATION_ORDER = ("fetched_at", "page_id", "ordinal")
WEATHER_ORDER = ("fetched_at", "doc_id", "member_index")


# ---------------------------------------------------------------- rows per feed


def price_slots(documents: DataFrame) -> DataFrame:
    """Expanded ``(time, price)`` slots of usable price documents, with arrival order."""
    return shred.expand_price_blocks(shred.parse_price_documents(documents))


def generation_records(pages: DataFrame) -> DataFrame:
    """Records of usable grid pages, with arrival order."""
    return shred.grid_records(shred.parse_grid_pages(pages))


def weather_rows(documents: DataFrame, ignore_name_length: bool = False) -> DataFrame:
    """Kept members of usable weather documents, with arrival order."""
    return shred.weather_observations(shred.parse_weather_documents(documents), ignore_name_length)


def first_prices(slots: DataFrame) -> DataFrame:
    return firstwins.earliest_per_key(slots, PRICE_KEYS, PRICE_ORDER, ("price",))


def first_generation(records: DataFrame) -> DataFrame:
    first = firstwins.earliest_per_key(records, GENERATION_KEYS, GENERATION_ORDER, ("end_time", "value"))
    return first.select("dataset_id", "start_time", "end_time", "value")


def first_weather(rows: DataFrame) -> DataFrame:
    return firstwins.earliest_per_key(rows, WEATHER_KEYS, WEATHER_ORDER, ("parameter_value",))


# ---------------------------------------------------------------- payload checks


def verdicts(source: str, parsed: DataFrame) -> DataFrame:
    """Usability of each parsed payload of one source, the first failing reason and the rows it yields.

    Columns: ``source``, ``payload_id``, ``request_id``, ``fetched_at``,
    ``usable``, ``reason``, ``rows``.  Slot counts of price documents are
    computed from the parsed blocks without expanding them.
    """
    slots = F.when(F.col("usable"), shred.document_slot_count(F.col("periods"))).otherwise(F.lit(0)) if source == SOURCE_PRICES else None
    payload_id, rows = {
        SOURCE_PRICES: ("doc_id", slots),
        SOURCE_GRID: ("page_id", F.col("record_count")),
        SOURCE_WEATHER: ("doc_id", F.col("kept_members")),
    }[source]
    return parsed.select(
        F.lit(source).alias("source"),
        F.col(payload_id).alias("payload_id"),
        "request_id",
        "fetched_at",
        "usable",
        "reason",
        rows.cast("bigint").alias("rows"),
    )


def validate_payloads(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """The verdicts on every archived payload of all sources."""
    return (
        verdicts(SOURCE_PRICES, shred.parse_price_documents(price_documents))
        .unionByName(verdicts(SOURCE_GRID, shred.parse_grid_pages(grid_pages)))
        .unionByName(verdicts(SOURCE_WEATHER, shred.parse_weather_documents(weather_documents)))
    )


def parsed_row_counts(requests: DataFrame, validation: DataFrame) -> DataFrame:
    """Payloads archived and rows parsed per request (0 for requests with no usable payload)."""
    per_request = validation.groupBy("source", "request_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.when(F.col("usable"), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("rows_parsed"),
    )
    joined = requests.select("request_id", "source").join(per_request, ["source", "request_id"], "left")
    return joined.select(
        "request_id",
        "source",
        F.coalesce(F.col("payloads"), F.lit(0)).cast("bigint").alias("payloads"),
        F.coalesce(F.col("rows_parsed"), F.lit(0)).cast("bigint").alias("rows_parsed"),
    )


def check_load_constraints(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """Per feed: shredded rows, rows with a NULL key part, over-long names, and whether to write.

    Over-long names are counted rather than used to reject the payload, so
    the check sees the rows a load would try to write.  Each feed is one
    global aggregate, so all three rows are present even for empty input.
    """

    def summary(rows: DataFrame, source: str, keys: tuple[str, ...], long_name: F.Column) -> DataFrame:
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        return rows.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(null_key).alias("null_key_rows"),
            F.count_if(long_name).alias("long_name_rows"),
        ).select(F.lit(source).alias("source"), "rows", "null_key_rows", "long_name_rows")

    too_long = F.coalesce(F.length("parameter_name") > F.lit(MAX_PARAMETER_NAME_LENGTH), F.lit(False))
    parts = [
        summary(price_slots(price_documents), SOURCE_PRICES, PRICE_KEYS, F.lit(False)),
        summary(generation_records(grid_pages), SOURCE_GRID, GENERATION_KEYS, F.lit(False)),
        summary(weather_rows(weather_documents, ignore_name_length=True), SOURCE_WEATHER, WEATHER_KEYS, too_long),
    ]
    combined = reduce(DataFrame.unionByName, parts)
    return combined.select(
        "source",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        F.col("long_name_rows").cast("bigint").alias("long_name_rows"),
        ((F.col("null_key_rows") == 0) & (F.col("long_name_rows") == 0)).alias("passes"),
    )


def touched_rows(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """``(source, time)`` of every row a batch of payloads shreds to, new keys or not."""
    return (
        price_slots(price_documents).select(F.lit(SOURCE_PRICES).alias("source"), F.col("time"))
        .unionByName(generation_records(grid_pages).select(F.lit(SOURCE_GRID).alias("source"), F.col("start_time").alias("time")))
        .unionByName(weather_rows(weather_documents).select(F.lit(SOURCE_WEATHER).alias("source"), F.col("time")))
    )


def batch_hours(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """UTC hours a batch touches per feed, with the number of rows in each."""
    touched = touched_rows(price_documents, grid_pages, weather_documents)
    return touched.groupBy("source", hour_floor("time").alias("hour")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def quarantine_summary(validation: DataFrame) -> DataFrame:
    """Unusable payloads per source, reason and UTC fetch date.

    A sudden rise for one reason usually means a provider changed its
    format.  Columns: ``source``, ``reason``, ``fetch_date``, ``payloads``,
    ``requests`` (distinct requests affected).
    """
    unusable = validation.filter(~F.col("usable"))
    return unusable.groupBy("source", "reason", utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payloads"),
        F.count_distinct("request_id").cast("bigint").alias("requests"),
    )
