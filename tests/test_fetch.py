"""Parallel fetching with a made-up provider: paging, failures and archiving."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import sys
import urllib.parse

from pyspark import cloudpickle

from voltlake.plans import archive
from voltlake.sources import fetch

# The made-up transport below runs in Python workers, which cannot import
# this test module; ship its functions by value instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_transport(url: str, params: dict, headers: dict) -> tuple[int, bytes]:
    """A made-up provider: three grid pages per dataset, one failing station, one server error."""
    if "datasets" in url:
        page = int(params["page"])
        body = {"data": [{"startTime": params["startTime"], "endTime": params["endTime"], "value": page}],
                "pagination": {"currentPage": page, "lastPage": 3}}
        return 200, json.dumps(body).encode()
    if "wfs" in url:
        if params["fmisid"] == 2:
            raise ConnectionError("made-up network failure")
        return 200, b"<wfs:FeatureCollection/>"
    if params["periodStart"].startswith("202402"):
        return 503, b"busy"
    return 200, b"<Publication_MarketDocument/>"


def _requests(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "entso_e", None, t, t + dt.timedelta(days=1), t),
        (2, "entso_e", None, t + dt.timedelta(days=31), t + dt.timedelta(days=32), t),
        (3, "fingrid", 75, t, t + dt.timedelta(days=1), t),
        (4, "fingrid", 193, t, t + dt.timedelta(days=1), t),
        (5, "fmi", 1, t, t + dt.timedelta(days=1), t),
        (6, "fmi", 2, t, t + dt.timedelta(days=1), t),
    ]
    schema = "request_id bigint, source string, entity_id bigint, start_time timestamp, end_time timestamp, requested_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_calls_follow_the_provider_apis():
    t = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)
    url, params, headers = fetch.grid_call(75, t, t, 2, fetch.Credentials(grid_api_key="k"))
    assert url.endswith("/datasets/75/data") and params["page"] == 2 and headers == {"x-api-key": "k"}
    _, params, _ = fetch.price_call(t, t, fetch.Credentials(price_token="tok"))
    assert params["periodStart"] == "202401010600" and params["documentType"] == "A44"
    url, params, _ = fetch.weather_call(100971, t, t)
    assert "fmisid=100971" in urllib.parse.urlencode(params) and params["starttime"] == "2024-01-01T06:00:00Z"


def test_fetch_and_archive(spark, scratch_dir):
    requests = _requests(spark)
    outcomes = {}
    for source, name in [("entso_e", "price_documents"), ("fingrid", "grid_pages"), ("fmi", "weather_documents")]:
        path = os.path.join(scratch_dir, "fetched", name)
        outcomes[source] = fetch.fetch_and_archive(requests, source, path, fake_transport).collect()
    grid = sorted((r["request_id"], r["page"]) for r in outcomes["fingrid"])
    assert grid == [(3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (4, 3)]
    prices = {r["request_id"]: (r["http_status"], r["error"]) for r in outcomes["entso_e"]}
    assert prices == {1: (200, None), 2: (503, "HTTP 503")}
    weather = {r["request_id"]: r for r in outcomes["fmi"]}
    assert weather[5]["error"] is None and weather[6]["error"].startswith("ConnectionError")
    pages = spark.read.parquet(os.path.join(scratch_dir, "fetched", "grid_pages"))
    assert pages.count() == 6 and pages.select("page_id").distinct().count() == 6
    docs = spark.read.parquet(os.path.join(scratch_dir, "fetched", "price_documents"))
    weather_docs = spark.read.parquet(os.path.join(scratch_dir, "fetched", "weather_documents"))
    # Successful responses are archived; error bodies and failed calls are sent again.
    assert docs.count() == 1 and weather_docs.count() == 1
    retry = archive.retry_failed_requests(requests, docs, pages, weather_docs).collect()
    assert sorted(r["request_id"] for r in retry) == [2, 6]


def test_ingest_feed_loads_once(spark, scratch_dir):
    from voltlake.plans import feeds

    requests = _requests(spark)
    archive_folder = os.path.join(scratch_dir, "feed-archive")
    raw_folder = os.path.join(scratch_dir, "feed-raw")
    counts = {r["request_id"]: r for r in feeds.ingest_feed(spark, requests, "fingrid", archive_folder, raw_folder, fake_transport).collect()}
    # Three made-up pages of one record each per request.
    assert {k: (r["payloads"], r["rows_parsed"]) for k, r in counts.items()} == {3: (3, 3), 4: (3, 3)}
    generation = spark.read.parquet(os.path.join(raw_folder, "generation.parquet"))
    first = sorted((r["dataset_id"], r["value"]) for r in generation.collect())
    # Every page of a request covers the same interval; the first page wins.
    assert first == [(75, 1.0), (193, 1.0)]
    feeds.ingest_feed(spark, requests, "fingrid", archive_folder, raw_folder, fake_transport).collect()
    again = sorted((r["dataset_id"], r["value"]) for r in spark.read.parquet(os.path.join(raw_folder, "generation.parquet")).collect())
    assert again == first
