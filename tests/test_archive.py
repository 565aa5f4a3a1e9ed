"""Archive jobs against straightforward per-payload implementations."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from voltlake import jobs
from voltlake.plans import archive
from voltlake.sources import tables

FOLDERS = ["sf01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _revisions(arrivals, stored):
    """arrivals: [(order, key, value)], stored: {key: value} -> [(key, kept, latest, versions)]."""
    per_key = defaultdict(list)
    for order, key, value in arrivals:
        per_key[key].append((order, value))
    out = []
    for key in set(per_key) | set(stored):
        items = sorted(per_key.get(key, []), key=lambda x: x[0])
        values = [v for _, v in items] + ([stored[key]] if key in stored else [])
        distinct = {("nan" if isinstance(v, float) and v != v else v) for v in values}
        if len(distinct) < 2:
            continue
        kept = stored[key] if key in stored else items[0][1]
        out.append((key, kept, items[-1][1], len(distinct)))
    return out


def test_duplicate_payloads_decides_on_bytes(spark):
    # Made-up payloads: equal bytes under different requests, and near-equal bytes.
    docs = spark.createDataFrame(
        [(1, 10, b"<a/>"), (2, 11, b"<a/>"), (3, 12, b"<a/> "), (4, 13, b"<a/>")],
        "doc_id bigint, request_id bigint, payload binary",
    ).withColumn("fetched_at", F.current_timestamp())
    empty_pages = spark.createDataFrame([], "page_id bigint, request_id bigint, dataset_id int, fetched_at timestamp, payload binary")
    empty_weather = spark.createDataFrame([], "doc_id bigint, request_id bigint, station_id bigint, fetched_at timestamp, payload binary")
    out = archive.duplicate_payloads(docs, empty_pages, empty_weather)
    assert sorted(tuple(r) for r in out.collect()) == [("entso_e", 2, 1), ("entso_e", 4, 1)]


def _path(source, ext, fetched_at):
    t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=fetched_at)
    return f"{source}/{t:%Y/%m/%d}/{source}_{t:%Y%m%dT%H%M%S}Z.{ext}"


def test_archive_path_ignores_session_zone(spark):
    # A made-up weather document fetched just after 06:15:03 UTC.
    fetched = dt.datetime(2024, 1, 2, 6, 15, 3, 987000, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([(7, 70, 100971, fetched, b"<x/>")],
                                 "doc_id bigint, request_id bigint, station_id bigint, fetched_at timestamp, payload binary")
    empty_prices = spark.createDataFrame([], "doc_id bigint, request_id bigint, fetched_at timestamp, payload binary")
    empty_pages = spark.createDataFrame([], "page_id bigint, request_id bigint, dataset_id int, fetched_at timestamp, payload binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = archive.bronze_rows(empty_prices, empty_pages, docs).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["archive_path"] == "fmi/2024/01/02/fmi_20240102T061503Z.xml"
    assert row["fetch_date"] == dt.date(2024, 1, 2)
    assert (row["entity_id"], row["payload_bytes"]) == (100971, 4)
