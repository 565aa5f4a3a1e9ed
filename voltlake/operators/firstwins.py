"""Insert-if-absent loading: the first value written for a key is kept forever.

Incoming rows carry an *arrival order* (fetch time, payload id, position in
the payload).  For every key the earliest-arriving row wins, whole, even when
its value is NULL; a key already stored keeps its stored row.  Corrections and
revised forecasts are therefore discarded, exactly as a keyed table with
``ON CONFLICT DO NOTHING`` would do.

The earliest row per key is found with ``min`` over a struct whose leading
fields are the arrival order.  That is an ordinary aggregate: rows are
combined map-side before the shuffle, so a key that repeats in a third of
all payloads still sends only one partial row per task instead of landing
whole in a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key holding the values of its earliest-arriving row.

    ``order`` must make arrival unique within a key (for example fetch time,
    payload id and position), so no value column ever decides a tie.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])


def in_span_of(stored: DataFrame, arrivals: DataFrame, time_key: str) -> DataFrame:
    """The stored rows within the span of ``time_key`` that the arrivals cover.

    The span is found first, so that the scan of the stored table can skip
    the rest.  The arrivals should be written or kept, not computed twice.
    """
    span = arrivals.agg(F.unix_micros(F.min(time_key)), F.unix_micros(F.max(time_key))).first()
    return stored.filter(F.col(time_key).between(*[F.timestamp_micros(F.lit(t).cast("bigint")) for t in span]))


def new_rows(first_arrivals: DataFrame, stored: DataFrame, keys: Sequence[str], time_key: str) -> DataFrame:
    """Rows whose key is not stored yet (the rows an append would add)."""
    covered = in_span_of(stored, first_arrivals, time_key)
    return first_arrivals.join(covered.select(*keys), list(keys), "left_anti")
