"""Lasting tables: creation, repeated and stopped loads, compaction, replaced versions, and backfill plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from voltlake import schemas
from voltlake.plans import feeds, rawtables
from voltlake.session import new_folder
from voltlake.sources import tables, versions


def test_load_into_empty_tables(spark, sf001):
    root, none = new_folder(spark, "test-raw"), spark.createDataFrame([], schemas.PRICES)
    added = feeds.load_archive("prices", tables.price_documents(spark, sf001), none, root)
    assert added.count() == rawtables.read(spark, root, "prices").count() > 0


def test_compaction_keeps_rows_and_readers(spark):
    root, t = new_folder(spark, "test-raw"), dt.datetime(2024, 1, 31, 23, tzinfo=dt.timezone.utc)
    rows = [(t + dt.timedelta(hours=i), None if i % 3 else float(i)) for i in range(30)]
    rawtables.create(root, "prices", spark.createDataFrame(rows[:1], schemas.PRICES))
    for row in rows[1:12]:
        rawtables.add_new_keys(spark.createDataFrame([row], schemas.PRICES), root, "prices")
    old = rawtables.read(spark, root, "prices")
    rawtables.compact(spark, root, "prices")
    rawtables.add_new_keys(spark.createDataFrame(rows, schemas.PRICES), root, "prices")
    assert old.count() == 12 and rawtables.read(spark, root, "prices").count() == 30
    version = versions.current_version(spark, f"{root}/prices").removeprefix("file:")
    files = [f for _, _, names in os.walk(version) for f in names if f.endswith(".parquet")]
    assert len(files) <= 4  # two months, written by the compaction and by one load


def test_replaced_tables(spark):
    table = new_folder(spark, "test-versions")
    assert versions.current_version(spark, table) is None
    first = versions.replace(spark.range(3), table)
    versions.replace(spark.range(5), table)
    spark.range(9).write.parquet(versions.new_version(table))  # never published
    assert first.count() == 3
    assert spark.read.parquet(versions.current_version(spark, table)).count() == 5
