"""Shredders and loads against straightforward per-document implementations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from compare import assert_same_rows, spark_rows
from voltlake import schemas
from voltlake.operators import firstwins
from voltlake.plans import ingest
from voltlake.sources import tables

FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_constraints_find_long_names_and_missing_keys(spark):
    # Documents made up for the test.
    member = "<member><BsWfsElement><Time>2024-01-01T00:00:00Z</Time><ParameterName>{}</ParameterName><ParameterValue>1</ParameterValue></BsWfsElement></member>"
    rows = [
        (i, i, station, None, f"<FeatureCollection>{member.format('n' * length)}</FeatureCollection>".encode())
        for i, (station, length) in enumerate([(1, 50), (1, 51), (None, 5)])
    ]
    weather = spark.createDataFrame(rows, "doc_id long, request_id long, station_id long, fetched_at timestamp, payload binary")
    none = lambda schema: spark.createDataFrame([], schema)
    found = ingest.check_load_constraints(none(schemas.PRICE_DOCUMENTS), none(schemas.GRID_PAGES), weather)
    assert_same_rows(spark_rows(found), [("entso_e", 0, 0, 0, True), ("fingrid", 0, 0, 0, True), ("fmi", 3, 1, 1, False)])


def test_only_the_stored_span_of_a_batch_is_read(spark, sf01):
    stored = tables.prices(spark, sf01)
    arrivals = stored.filter("time < '2023-10-26'").withColumn("time", F.expr("time + interval 1 second"))
    added = firstwins.new_rows(arrivals.unionByName(stored.limit(3)), stored, ["time"], "time")
    assert added.count() == arrivals.count() > 0
    plan = added._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(time" in plan and "LessThanOrEqual(time" in plan
