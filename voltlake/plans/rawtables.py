"""The lasting raw tables ``prices``, ``generation`` and ``weather`` under one folder.

Rows lie in folders by UTC month, so that loads add few files and readers of a span
skip the others.  A load appends only keys that a table lacks.  If it stops midway,
some of its rows may be there already; a repeated load finds them and adds the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.timecols import utc_date
from voltlake.operators import firstwins
from voltlake.session import written
from voltlake.sources import versions

TIME_COLUMNS = {"prices": "time", "generation": "start_time", "weather": "time"}


def month_of(name: str) -> F.Column:
    """First day of the UTC month that a row of the table belongs to."""
    return F.trunc(utc_date(TIME_COLUMNS[name]), "month")


def _write(rows: DataFrame, name: str, version: str) -> None:
    """Add rows to a version; months with few rows get one file, and large ones several."""
    by_month = rows.withColumn("month", month_of(name)).hint("rebalance", "month")
    by_month.write.mode("append").partitionBy("month").parquet(version)


def create(root: str, name: str, stored: DataFrame) -> bool:
    """Create a raw table from the rows stored so far, unless it exists; True when created."""
    spark, table = stored.sparkSession, f"{root}/{name}"
    if versions.current_version(spark, table):
        return False
    version = versions.new_version(table)
    _write(stored.select(*schemas.RAW_TABLES[name][0].fieldNames()), name, version)
    versions.publish(spark, table, version)
    return True


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a raw table as last published, with everything loaded since."""
    version = versions.current_version(spark, f"{root}/{name}")
    if version is None:
        raise FileNotFoundError(f"no raw table {name} under {root}")
    schema = schemas.RAW_TABLES[name][0]
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


def add_new_keys(rows: DataFrame, root: str, name: str) -> None:
    """Append the rows whose key the raw table lacks; ``rows`` has each key once."""
    spark, (schema, keys) = rows.sparkSession, schemas.RAW_TABLES[name]
    new = written(firstwins.new_rows(rows, read(spark, root, name), keys, TIME_COLUMNS[name]), f"new-{name}")
    if not new.isEmpty():
        _write(new.select(*schema.fieldNames()), name, versions.current_version(spark, f"{root}/{name}"))


def compact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rewrite a raw table into few files per month, and describe each month.

    Readers keep the files they opened, and a stop before the end changes nothing.
    """
    table = f"{root}/{name}"
    version = versions.new_version(table)
    _write(read(spark, root, name), name, version)
    versions.publish(spark, table, version)
    time = F.col(TIME_COLUMNS[name])
    return read(spark, root, name).groupBy(month_of(name).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
    ).select(F.lit(name).alias("table_name"), "month", "rows", "first_time", "last_time")


def describe(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the raw tables: its type, its place in the key, and how many rows have it."""
    parts = []
    for name, (schema, keys) in schemas.RAW_TABLES.items():
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(keys.index(field.name) + 1 if field.name in keys else None).cast("int").alias("key_position"),
                F.count(field.name).alias("filled_rows"),
            )
            for position, field in enumerate(schema, 1)
        ]
        parts.append(stored[name].agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
