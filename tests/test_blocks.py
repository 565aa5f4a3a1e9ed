"""Hand-worked price block cases: forward fill, ordering, gaps and unusable documents."""

from __future__ import annotations

import datetime as dt

import pytest

from voltlake.operators import shred
from voltlake.plans import ingest

NS = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"
T0 = dt.datetime(2024, 1, 1)


def document(minutes: int, resolution: str, points: list[tuple], namespace: str = NS) -> bytes:
    end = T0 + dt.timedelta(minutes=minutes)
    pts = "".join(f"<Point><position>{p}</position><price.amount>{v}</price.amount></Point>" for p, v in points)
    return (
        f'<Publication_MarketDocument xmlns="{namespace}"><TimeSeries><Period>'
        f"<timeInterval><start>{T0:%Y-%m-%dT%H:%M}Z</start><end>{end:%Y-%m-%dT%H:%M}Z</end></timeInterval>"
        f"<resolution>{resolution}</resolution>{pts}</Period></TimeSeries></Publication_MarketDocument>"
    ).encode()


CASES = [
    ("sparse", 120, "PT15M", [(1, 10), (3, 20), (6, -4)], 0, [10, 10, 20, 20, 20, -4, -4, -4]),
    ("dense", 120, "PT60M", [(1, 10), (2, -5)], 0, [10, -5]),
    ("unsorted", 60, "PT15M", [(3, 20), (1, 10)], 0, [10, 10, 20, 20]),
    ("leading gap", 60, "PT15M", [(3, 7)], 30, [7, 7]),
    ("repeated position", 60, "PT15M", [(1, 9), (1, 5)], 0, [9, 9, 9, 9]),
    ("past the end", 60, "PT15M", [(1, 10), (7, 20)], 0, [10] * 6),
    ("position zero", 60, "PT15M", [(0, 2)], -15, [2] * 5),
    ("half slot", 150, "PT60M", [(1, 1)], 0, [1, 1]),
    ("padded numbers", 60, "PT60M", [(" 1 ", "\n 3.5 ")], 0, [3.5]),
]


@pytest.mark.parametrize("name,minutes,resolution,points,first_offset,prices", CASES, ids=[c[0] for c in CASES])
def test_block_case(spark, name, minutes, resolution, points, first_offset, prices):
    docs = spark.createDataFrame(
        [(1, 1, T0, document(minutes, resolution, points))], "doc_id bigint, request_id bigint, fetched_at timestamp, payload binary"
    )
    step = 15 if resolution == "PT15M" else 60
    got = sorted((r.time, r.price) for r in ingest.price_slots(docs).collect())
    expected = [(T0 + dt.timedelta(minutes=first_offset + i * step), float(p)) for i, p in enumerate(prices)]
    assert got == expected
    counted = shred.parse_price_documents(docs).select(shred.document_slot_count("periods").alias("n")).first().n
    assert counted == len(prices)


@pytest.mark.parametrize(
    "payload,reason",
    [
        (document(60, "PT15M", []), None),
        (document(60, "PT30M", [(1, 2)]), "unsupported_resolution"),
        (document(60, "PT30M", []), "unsupported_resolution"),
        (document(60, "PT60M", [(1, "")]), "bad_point"),
        (document(60, "PT60M", [("x", 1)]), "bad_point"),
        (document(60, "PT30M", [(1, 2)], namespace="urn:other"), None),
        (b"<Publication_MarketDocument><TimeSeries>", "not_parseable"),
        (b"", "not_parseable"),
    ],
    ids=["no points", "pt30m", "pt30m empty", "empty price", "bad position", "other namespace", "truncated", "empty"],
)
def test_document_usability(spark, payload, reason):
    docs = spark.createDataFrame([(1, 1, T0, payload)], "doc_id bigint, request_id bigint, fetched_at timestamp, payload binary")
    row = shred.parse_price_documents(docs).first()
    assert row.reason == reason
    assert row.usable == (reason is None)
    assert ingest.price_slots(docs).count() == 0


def test_missing_price_amount_is_bad_point(spark):
    payload = document(60, "PT60M", [(1, 2)]).replace(b"<price.amount>2</price.amount>", b"")
    docs = spark.createDataFrame([(1, 1, T0, payload)], "doc_id bigint, request_id bigint, fetched_at timestamp, payload binary")
    assert shred.parse_price_documents(docs).first().reason == "bad_point"
