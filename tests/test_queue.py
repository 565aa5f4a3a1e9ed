"""Queued requests against sending each one by hand to the recorded provider."""

from __future__ import annotations

import datetime as dt

import pytest
from voltlake.plans import queue
from voltlake.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def received(status) -> bool:
    return status is not None and 200 <= status < 300


def written_as(micros: int, pattern: str) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).strftime(pattern)


def flat(key) -> tuple:
    return key if isinstance(key, tuple) else (key,)


def test_last_page_may_change_on_the_way(spark):
    # Made-up responses: request 1 grows and then loses a page, 2 shrinks, 3 states nothing, 4 has no first page.
    body = '{{"data":[],"pagination":{{"lastPage":{}}}}}'
    answers = [(1, 1, body.format(2)), (1, 2, body.format(4)), (1, 4, body.format(4)), (2, 1, body.format(3)), (2, 2, body.format(1)), (2, 3, body.format(3)), (3, 1, "[]"), (4, 2, body.format(3))]
    responses = spark.createDataFrame([(r, p, 200, b.encode()) for r, p, b in answers], "request_id long, page int, status int, body binary")
    requests = spark.createDataFrame([(i, "fingrid", e) for i, e in ((1, 7), (2, 7), (3, 7), (4, 7), (5, None))], "request_id long, source string, entity_id long")
    found = {(r.request_id, r.page, r.archived) for r in queue.asked_pages(requests, responses).collect()}
    assert found == {(1, 1, True), (1, 2, True), (1, 3, False), (2, 1, True), (2, 2, True), (3, 1, True), (4, 1, False)}
