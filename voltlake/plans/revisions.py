"""What first-write-wins throws away, and how often the archive repeats itself.

A key (a price time, a grid interval) can arrive many times: providers
revise values, overlapping requests return the same interval, and a price
day is published at more than one resolution.  The loads keep the stored
or earliest-arriving value; these jobs report the keys whose candidate
values disagree, with the value kept and the latest one seen, and estimate
how many archived records each interval has.

Every job is one aggregation per key.  The aggregates (``min``/``max`` over
arrival structs, distinct counts) are computed partially map-side, so a key
repeated in a third of all payloads still shuffles only one partial row per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.plans import ingest

# Relative standard error of the approximate distinct count; the error stays
# well inside a few percent at any volume.
DISTINCT_RSD = 0.01


def _revisions(
    arrivals: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Keys with at least two distinct candidate values.

    Candidates are the stored value (if any) and every arriving value,
    repeats included; NULL counts as one value.  Returns the keys with
    ``kept`` (stored, else earliest arrival), ``latest`` (latest arrival)
    and ``versions`` (distinct values).
    """
    arrival = F.struct(*[F.col(c) for c in order], F.col(value).alias("v"))
    incoming = arrivals.select(
        *keys, F.col(value).alias("_value"), arrival.alias("_arrival"), F.lit(None).cast("struct<v:double>").alias("_stored")
    )
    kept_rows = stored.select(
        *keys,
        F.col(value).alias("_value"),
        F.lit(None).cast(incoming.schema["_arrival"].dataType).alias("_arrival"),
        F.struct(F.col(value).alias("v")).alias("_stored"),
    )
    candidates = incoming.unionByName(kept_rows)
    per_key = candidates.groupBy(*keys).agg(
        F.count_distinct("_value").alias("_distinct"),
        F.max(F.col("_value").isNull().cast("int")).alias("_has_null"),
        F.max("_stored").alias("_stored"),
        F.min("_arrival").alias("_first"),
        F.max("_arrival").alias("_last"),
    )
    versions = (F.col("_distinct") + F.col("_has_null")).cast("bigint")
    return per_key.filter(versions >= 2).select(
        *keys,
        F.when(F.col("_stored").isNotNull(), F.col("_stored.v")).otherwise(F.col("_first.v")).alias("kept"),
        F.col("_last.v").alias("latest"),
        versions.alias("versions"),
    )


def price_revisions(price_documents: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Price times whose stored and archived prices disagree.

    Columns: ``time``, ``kept_price``, ``latest_price``, ``versions``.
    """
    slots = ingest.price_slots(price_documents)
    out = _revisions(slots, stored_prices.select("time", "price"), ingest.PRICE_KEYS, ingest.PRICE_ORDER, "price")
    return out.select("time", F.col("kept").alias("kept_price"), F.col("latest").alias("latest_price"), "versions")


def discarded_revisions(grid_pages: DataFrame, stored_generation: DataFrame) -> DataFrame:
    """Grid keys whose stored and archived values disagree.

    Columns: ``dataset_id``, ``start_time``, ``kept_value``,
    ``latest_value``, ``versions``.
    """
    records = ingest.generation_records(grid_pages)
    stored = stored_generation.select(F.col("dataset_id").cast("int").alias("dataset_id"), "start_time", "value")
    out = _revisions(records, stored, ingest.GENERATION_KEYS, ingest.GENERATION_ORDER, "value")
    return out.select(
        "dataset_id", "start_time", F.col("kept").alias("kept_value"), F.col("latest").alias("latest_value"), "versions"
    )


def bronze_record_redundancy(grid_pages: DataFrame) -> DataFrame:
    """Archived records per distinct interval, per grid dataset.

    ``records`` is exact; ``distinct_intervals`` is a HyperLogLog++ estimate,
    so the job needs one pass and no shuffle of the interval values
    themselves, only of fixed-size sketches.
    """
    records = ingest.generation_records(grid_pages)
    per_dataset = records.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("start_time", DISTINCT_RSD).alias("distinct_intervals"),
    )
    return per_dataset.select(
        "dataset_id",
        F.col("records").cast("bigint").alias("records"),
        F.col("distinct_intervals").cast("bigint").alias("distinct_intervals"),
        (F.col("records") / F.col("distinct_intervals")).alias("redundancy"),
    )
