"""Streamed loads and gold refresh against the batch jobs, across batches, restarts and retries."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from voltlake import jobs, schemas
from voltlake.operators import shred
from voltlake.plans import models
from voltlake.sources import tables
from voltlake.streaming import gold, loads

STARTING = {"prices": tables.prices, "generation": tables.generation, "weather": tables.weather}
BATCH_JOBS = {"prices": jobs.ingest_prices, "generation": jobs.ingest_generation, "weather": jobs.ingest_weather}


def stage(folder: str, archive: str, id_column: str, landing: str, chunks: int, reverse: bool = False) -> list[str]:
    """Split an archive into ``chunks`` Parquet files in arrival order (or reversed), not yet visible."""
    table = pq.read_table(f"{folder}/{archive}.parquet")
    order = pc.sort_indices(table, sort_keys=[("fetched_at", "ascending"), (id_column, "ascending")])
    table = table.take(order)
    size = max(1, -(-table.num_rows // chunks))
    parts = [table.slice(i, size) for i in range(0, table.num_rows, size)]
    if reverse:
        parts.reverse()
    os.makedirs(landing, exist_ok=True)
    staged = []
    for i, part in enumerate(parts):
        path = os.path.join(landing, f".pending-{i:03d}.parquet")
        pq.write_table(part, path)
        staged.append(path)
    return staged


def publish(paths: list[str]) -> None:
    """Make staged files visible to the stream, one after another."""
    for path in paths:
        os.rename(path, path.replace(".pending-", "part-"))


def _roots() -> str:
    return tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.fixture(params=["odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", ["prices", "generation", "weather"])
def test_stream_equals_batch_load_across_restart(spark, folder, name):
    feed = loads.FEEDS[name]
    root = _roots()
    landing = os.path.join(root, "landing")
    staged = stage(folder, feed.archive, feed.payload_id, landing, chunks=4)
    where = loads.StreamLocations.under(root, name)
    starting = STARTING[name](spark, folder)
    half = len(staged) // 2
    publish(staged[:half])
    loads.run_to_end(spark, feed, loads.archive_stream(spark, feed, landing, files_per_batch=1), starting, where)
    batches_before = sorted(os.listdir(where.table))
    publish(staged[half:])
    result = loads.run_to_end(spark, feed, loads.archive_stream(spark, feed, landing, files_per_batch=1), starting, where)
    batches_after = sorted(os.listdir(where.table))
    # The restart resumed: earlier batch folders stay, one new folder per new file.
    assert set(batches_before) <= set(batches_after)
    assert len([b for b in batches_after if b.startswith("batch_id=")]) == len(staged) + 1
    expected = BATCH_JOBS[name](spark, folder)
    assert_same_rows(spark_rows(result), spark_rows(expected.select(*result.columns)))


@pytest.mark.parametrize("name", ["prices", "generation"])
def test_stream_out_of_arrival_order(spark, odd, name):
    feed = loads.FEEDS[name]
    root = _roots()
    landing = os.path.join(root, "landing")
    publish(stage(odd, feed.archive, feed.payload_id, landing, chunks=3, reverse=True))
    where = loads.StreamLocations.under(root, name)
    result = loads.run_to_end(
        spark, feed, loads.archive_stream(spark, feed, landing, files_per_batch=1), STARTING[name](spark, odd), where
    )
    expected = BATCH_JOBS[name](spark, odd)
    assert_same_rows(spark_rows(result), spark_rows(expected.select(*result.columns)))


def test_retried_batch_adds_nothing_twice(spark, odd):
    feed = loads.FEEDS["generation"]
    root = _roots()
    where = loads.StreamLocations.under(root, "generation")
    loads.seed(spark, feed, tables.generation(spark, odd), where.table)
    payloads = tables.grid_pages(spark, odd)
    loads.load_batch(spark, feed, payloads, 0, where.table, where.quarantine)
    once = spark_rows(spark.read.parquet(where.table))
    loads.load_batch(spark, feed, payloads, 0, where.table, where.quarantine)
    twice = spark_rows(spark.read.parquet(where.table))
    assert_same_rows(twice, once)
    quarantined = spark.read.parquet(where.quarantine).count()
    unusable = jobs.validate_payloads(spark, odd).filter("source = 'fingrid' AND NOT usable").count()
    assert quarantined == unusable
    expected = jobs.ingest_generation(spark, odd)
    assert_same_rows(spark_rows(loads.current(spark, feed, where.table)), spark_rows(expected))


def test_gold_refresh_equals_mart_of_loaded_tables(spark, folder):
    root = _roots()
    landings = {}
    for name, feed in loads.FEEDS.items():
        landing = os.path.join(root, "landing", feed.archive)
        publish(stage(folder, feed.archive, feed.payload_id, landing, chunks=3))
        landings[name] = landing
    streams = [loads.archive_stream(spark, loads.FEEDS[n], landings[n], files_per_batch=1) for n in loads.FEEDS]
    starting = {name: STARTING[name](spark, folder) for name in loads.FEEDS}
    state = os.path.join(root, "state")
    gold.start_refresh(spark, gold.envelopes(*streams), starting, state).awaitTermination()
    gold.ensure_built(spark, state)
    loaded = {name: BATCH_JOBS[name](spark, folder) for name in loads.FEEDS}
    expected = models.gold_from_raw(loaded["prices"], loaded["generation"], loaded["weather"])
    for model in gold.GOLD_MODELS:
        got = gold.read_gold(spark, state, model)
        assert_same_rows(spark_rows(got), spark_rows(expected[model].select(*got.columns)))


def test_a_batch_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(page_id):
        parsed.add(1)
        return page_id is not None

    feed = dataclasses.replace(loads.FEEDS["generation"], parse=lambda pages: shred.parse_grid_pages(pages.filter(counted("page_id"))))
    root = tempfile.mkdtemp()
    loads.seed(spark, feed, spark.createDataFrame([], schemas.RAW_TABLES["generation"][0]), f"{root}/table")
    # Made-up pages, one of them unusable.
    record = b'{"startTime":"2024-01-01T00:00:00Z","endTime":"2024-01-01T00:03:00Z","value":1}'
    pages = spark.createDataFrame([(1, 1, 5, 1, None, b"[" + record + b"]"), (2, 1, 5, 2, None, b"[")], schemas.GRID_PAGES)
    loads.load_batch(spark, feed, pages, 0, f"{root}/table", f"{root}/quarantine")
    assert loads.current(spark, feed, f"{root}/table").count() == 1
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    assert parsed.value == 2
