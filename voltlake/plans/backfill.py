"""Plan which time ranges to request next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.timecols import utc_date


def merged_ranges(ranges: DataFrame, *group: str) -> DataFrame:
    """Ranges of a group that overlap or touch, joined into one; columns ``start_time`` and ``end_time``."""
    in_order = Window.partitionBy(*group).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_time") <= reached, 0).otherwise(1)
    numbered = ranges.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(in_order))
    return numbered.groupBy(*group, "_range").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")).drop("_range")


def uncovered_ranges(requests: DataFrame, unarchived: DataFrame) -> DataFrame:
    """The longest ranges per source and entity that no archived request covers.

    They lie between the earliest start and the latest end of all the group's
    requests, include their start and exclude their end.  ``unarchived`` has the
    requests without a complete archive.  Ranges are first merged within each day they
    start on, so that a group with most of the requests is not merged in one task.
    """
    group = ("source", "entity_id")
    covers = requests.join(unarchived.select("request_id"), "request_id", "left_anti").filter("end_time > start_time")
    by_day = covers.select(*group, "start_time", "end_time", utc_date("start_time").alias("_day"))
    daily = merged_ranges(by_day, *group, "_day").drop("_day")
    spans = requests.groupBy(*group).agg(F.min("start_time").alias("first"), F.max("end_time").alias("last")).filter("last > first")
    edges = spans.select(*group, F.explode(F.array("first", "last")).alias("start_time")).withColumn("end_time", F.col("start_time"))
    ranges = merged_ranges(daily.unionByName(edges), *group)
    before = F.lag("end_time").over(Window.partitionBy(*group).orderBy("start_time"))
    return ranges.select(*group, before.alias("_from"), F.col("start_time").alias("end_time")).filter("_from IS NOT NULL").select(
        *group, F.col("_from").alias("start_time"), "end_time"
    )
