"""Tables that are replaced as a whole while others go on reading them.

A table is a folder of versions, each a folder of Parquet files::

    <table>/version-<id>/...
    <table>/published/00000001.version-<id>     one empty file per published version

Readers take the version that was published last.  A version is published when it
is complete, so a run that stops leaves the table as it was, and whoever still reads
an older version is not disturbed.  Older versions are kept.  Only one job at a time
may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _published(spark: SparkSession, table: str) -> list[str]:
    store, place = _files(spark, f"{table}/published")
    return sorted(f.getPath().getName() for f in store.listStatus(place)) if store.exists(place) else []


def new_version(table: str) -> str:
    """The folder to write the next version of a table to."""
    return f"{table}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make a complete version the one that readers take from now on."""
    last = _published(spark, table)[-1:]
    number = int(last[0].partition(".")[0]) + 1 if last else 1
    store, place = _files(spark, f"{table}/published/{number:08d}.{version.rpartition('/')[2]}")
    store.create(place, False).close()


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the published version, or None for a table that does not exist yet."""
    names = _published(spark, table)
    return f"{table}/{names[-1].partition('.')[2]}" if names else None


def replace(rows: DataFrame, table: str) -> DataFrame:
    """Publish the rows as the new content of a table, and read them back."""
    version = new_version(table)
    rows.write.parquet(version)
    publish(rows.sparkSession, table, version)
    return rows.sparkSession.read.schema(rows.schema).parquet(version)
