"""Fetch provider responses for many requests in parallel and archive them unchanged.

The request log (``fetch_requests``) lists what to fetch: a source, an
entity (grid dataset or weather station) and a UTC range.  The requests are
spread over the cluster by request id and each task issues its requests
with a *transport*, a function ``(url, params, headers) -> (status, body)``;
the default one uses the standard library.  Grid requests are paged: the
task follows ``pagination.lastPage`` and archives every page as received.

Every successful response is archived as it arrived, so the parsers can judge
it later; a failed one archives nothing and is reported, and the request then
shows up in the retry list.  Each job returns one outcome row
per response or failure and appends the responses to the archive table.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import state_root
from voltlake.vocabulary import (
    GRID_PAGE_SIZE,
    PRICE_DOCUMENT_TYPE,
    PRICE_ZONE,
    SOURCE_GRID,
    SOURCE_PRICES,
    SOURCE_WEATHER,
    WEATHER_STORED_QUERY,
)

# Public endpoints of the three providers.
PRICE_URL = "https://web-api.tp.entsoe.eu/api"
GRID_URL = "https://data.fingrid.fi/api/datasets/{dataset_id}/data"
WEATHER_URL = "https://opendata.fmi.fi/wfs"

Transport = Callable[[str, dict, dict], tuple[int, bytes]]

OUTCOME_SCHEMA = (
    "request_id bigint, source string, entity_id bigint, page int, fetched_at timestamp, "
    "http_status int, error string, payload binary"
)


@dataclass(frozen=True)
class Credentials:
    """Provider keys; the price provider needs a token, the grid provider an API key."""

    price_token: str = ""
    grid_api_key: str = ""


def http_transport(url: str, params: dict, headers: dict, timeout_s: float = 60.0) -> tuple[int, bytes]:
    """GET ``url`` with query ``params``; returns the status and the raw body."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    request = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()


def price_call(start: dt.datetime, end: dt.datetime, credentials: Credentials) -> tuple[str, dict, dict]:
    params = {
        "securityToken": credentials.price_token,
        "documentType": PRICE_DOCUMENT_TYPE,
        "in_Domain": PRICE_ZONE,
        "out_Domain": PRICE_ZONE,
        "periodStart": start.strftime("%Y%m%d%H%M"),
        "periodEnd": end.strftime("%Y%m%d%H%M"),
    }
    return PRICE_URL, params, {}


def grid_call(dataset_id: int, start: dt.datetime, end: dt.datetime, page: int, credentials: Credentials) -> tuple[str, dict, dict]:
    params = {
        "startTime": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "endTime": end.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "format": "json",
        "pageSize": GRID_PAGE_SIZE,
        "page": page,
    }
    return GRID_URL.format(dataset_id=dataset_id), params, {"x-api-key": credentials.grid_api_key}


def weather_call(station_id: int, start: dt.datetime, end: dt.datetime) -> tuple[str, dict, dict]:
    params = {
        "service": "WFS",
        "version": "2.0.0",
        "request": "GetFeature",
        "storedquery_id": WEATHER_STORED_QUERY,
        "fmisid": station_id,
        "starttime": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "endtime": end.strftime("%Y-%m-%dT%H:%M:%SZ"),
    }
    return WEATHER_URL, params, {}


def _last_page(body: bytes) -> int | None:
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    pagination = doc.get("pagination") if isinstance(doc, dict) else None
    last = pagination.get("lastPage") if isinstance(pagination, dict) else None
    return last if isinstance(last, int) and not isinstance(last, bool) else None


def _utc(value) -> dt.datetime:
    stamp = pd.Timestamp(value)
    return (stamp.tz_localize("UTC") if stamp.tzinfo is None else stamp.tz_convert("UTC")).to_pydatetime()


def _responses(row, transport: Transport, credentials: Credentials, pause_s: float) -> Iterator[dict]:
    """Every response (or failure) of one request, pages followed for grid requests."""
    source, start, end = row.source, _utc(row.start_time), _utc(row.end_time)
    page = 1
    while True:
        if source == SOURCE_PRICES:
            call = price_call(start, end, credentials)
        elif source == SOURCE_GRID:
            call = grid_call(int(row.entity_id), start, end, page, credentials)
        elif source == SOURCE_WEATHER:
            call = weather_call(int(row.entity_id), start, end)
        else:
            yield {"page": None, "http_status": None, "error": f"unknown source {source}", "payload": None}
            return
        fetched_at = dt.datetime.now(dt.timezone.utc)
        try:
            status, body = transport(*call)
        except Exception as err:  # any transport failure is reported, not raised
            yield {"page": page if source == SOURCE_GRID else None, "fetched_at": fetched_at,
                   "http_status": None, "error": f"{type(err).__name__}: {err}", "payload": None}
            return
        ok = 200 <= status < 300
        yield {"page": page if source == SOURCE_GRID else None, "fetched_at": fetched_at, "http_status": status,
               "error": None if ok else f"HTTP {status}", "payload": body}
        if source != SOURCE_GRID or not ok:
            return
        last = _last_page(body)
        if last is None or page >= last:
            return
        page += 1
        if pause_s:
            time.sleep(pause_s)


def fetch_responses(
    requests: DataFrame,
    transport: Transport = http_transport,
    credentials: Credentials = Credentials(),
    pause_s: float = 0.0,
    tasks: int | None = None,
) -> DataFrame:
    """One outcome row per response or failure of every request (schema ``OUTCOME_SCHEMA``).

    Requests are hash-partitioned by id into ``tasks`` tasks (default: the
    cluster's parallelism), so many ranges are fetched at once; each task
    works through its requests with ``pause_s`` between pages.
    """
    spark = requests.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    spread = requests.select("request_id", "source", "entity_id", "start_time", "end_time").repartition(n, "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for r in _responses(row, transport, credentials, pause_s):
                    outcome = {"request_id": row.request_id, "source": row.source, "entity_id": row.entity_id,
                               "fetched_at": r.get("fetched_at"), **r}
                    yield pd.DataFrame([outcome], columns=[c.split()[0] for c in OUTCOME_SCHEMA.split(", ")])

    return spread.mapInPandas(run, OUTCOME_SCHEMA)


def archive_rows(outcomes: DataFrame, source: str) -> DataFrame:
    """Archive rows of the successful responses of one source, ids derived from what identifies them.

    The body of a failed response is an error text, not data; it stays in the
    outcomes only, and its request can be sent again.

    A payload id hashes source, request, page and fetch time, so a response
    keeps its id however often the job's tasks are retried after the fetch.
    """
    received = outcomes.filter(
        (F.col("source") == F.lit(source)) & F.col("payload").isNotNull() & F.col("http_status").between(200, 299)
    )
    payload_id = F.abs(F.xxhash64(F.col("source"), F.col("request_id"), F.coalesce(F.col("page"), F.lit(0)), F.col("fetched_at")))
    if source == SOURCE_PRICES:
        return received.select(payload_id.alias("doc_id"), "request_id", "fetched_at", "payload")
    if source == SOURCE_GRID:
        return received.select(
            payload_id.alias("page_id"), "request_id", F.col("entity_id").cast("int").alias("dataset_id"), "page",
            "fetched_at", "payload",
        )
    return received.select(payload_id.alias("doc_id"), "request_id", F.col("entity_id").alias("station_id"), "fetched_at", "payload")


def fetch_and_archive(
    requests: DataFrame,
    source: str,
    archive_path: str,
    transport: Transport = http_transport,
    credentials: Credentials = Credentials(),
    pause_s: float = 0.0,
) -> DataFrame:
    """Fetch every request of ``source`` and append the responses to the archive at ``archive_path``.

    The responses are fetched once and checkpointed to the session's shared
    checkpoint folder before anything else reads them, so a lost executor
    never calls a provider again for the same run and the archive and the
    returned outcomes agree.  Returns the outcome rows without payload bytes.
    """
    state_root(requests.sparkSession)
    outcomes = fetch_responses(requests.filter(F.col("source") == F.lit(source)), transport, credentials, pause_s)
    outcomes = outcomes.checkpoint(eager=True)
    archive_rows(outcomes, source).write.mode("append").parquet(archive_path)
    return outcomes.withColumn("payload_bytes", F.octet_length("payload")).drop("payload")
