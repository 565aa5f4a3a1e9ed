"""Payloads that are nearly right must be quarantined, not read in part. All payloads are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.timecols import ISO_INSTANT_PATTERN, parse_instant
from voltlake.operators import shred
from voltlake.plans import archive

NAMESPACE = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"


def price_document(price="5", position="1", prefix="", after="", before="", inside=""):
    p = f"{prefix}:" if prefix else ""
    declared = f"xmlns:{prefix}" if prefix else "xmlns"
    return (
        f"<?xml version='1.0'?>{before}<{p}Publication_MarketDocument {declared}=\"{NAMESPACE}\">{inside}<{p}TimeSeries><{p}Period>"
        f"<{p}timeInterval><{p}start>2024-01-01T00:00Z</{p}start><{p}end>2024-01-01T02:00Z</{p}end></{p}timeInterval>"
        f"<{p}resolution>PT60M</{p}resolution><{p}Point><{p}position>{position}</{p}position><{p}price.amount>{price}</{p}price.amount>"
        f"</{p}Point></{p}Period></{p}TimeSeries></{p}Publication_MarketDocument>{after}"
    )


@pytest.mark.parametrize("payload,reason,slots", [
    (price_document(), None, 2),
    (price_document(prefix="pub"), None, 2),
    (price_document(after="\n<!-- end --> <?done?>\n"), None, 2),
    (price_document(price="5 & 6"), "not_parseable", 0),
    (price_document(price="&unknown;"), "not_parseable", 0),
    (price_document(inside="<!-- </Publication_MarketDocument> <x> -->"), None, 2),
    (price_document(inside="<note><![CDATA[</Publication_MarketDocument> & <y>]]></note>"), None, 2),
    (price_document(inside="<Publication_MarketDocument>again</Publication_MarketDocument>"), None, 2),
    (price_document(before="<!-- <TimeSeries> -->"), None, 2),
    (price_document(after="<oops>"), "not_parseable", 0),
    (price_document(after="text"), "not_parseable", 0),
    (price_document(after="<other>1</other>"), "not_parseable", 0),
    (price_document(after=price_document().partition("?>")[2]), "not_parseable", 0),
    ("plain text", "not_parseable", 0),
    (price_document()[:-20], "not_parseable", 0),
    (price_document(position="3000000000"), "bad_point", 0),
    ("", "not_parseable", 0),
    ("<a xmlns=\"other\"/>", None, 0),
])
def test_price_documents(spark, payload, reason, slots):
    rows = spark.createDataFrame([(1, 1, None, payload.encode())], "doc_id long, request_id long, fetched_at timestamp, payload binary")
    parsed = shred.parse_price_documents(rows)
    assert parsed.select("reason").first()[0] == reason
    assert shred.expand_price_blocks(parsed).count() == slots


RECORD = '{"startTime":"2024-01-01T00:00:00Z","endTime":"2024-01-01T00:03:00Z","value":1}'


@pytest.mark.parametrize("payload,reason", [
    (f"[{RECORD}]", None), (f" {{\"data\":[{RECORD}]}}\n", None), (f"[{RECORD}] x", "not_parseable"), (f"[{RECORD}", "not_parseable"),
    ('[],"x":1', "not_parseable"), ('[],"end"', "not_parseable"), (f"[{RECORD}]]", "not_parseable"), (f"[{RECORD}],[]", "not_parseable"), ("", "not_parseable"),
])
def test_grid_pages(spark, payload, reason):
    schema = "page_id long, request_id long, dataset_id int, page int, fetched_at timestamp, payload binary"
    parsed = shred.parse_grid_pages(spark.createDataFrame([(1, 1, 1, 1, None, payload.encode())], schema))
    assert parsed.select("reason", F.size("records")).first() == (reason, 0 if reason else 1)


@pytest.mark.parametrize("value,number", [
    ("1.5", 1.5), ("-2e3", -2000.0), ("null", None), ('"3"', "bad"), ('"NaN"', "bad"), ('""', "bad"), ("true", "bad"), ("{}", "bad"), ("", "bad"),
])
def test_grid_values_are_numbers_or_null(spark, value, number):
    record = RECORD.replace('"value":1', f'"value":{value}') if value else RECORD.replace(',"value":1', "")
    schema = "page_id long, request_id long, dataset_id int, page int, fetched_at timestamp, payload binary"
    pages = [(1, 1, 1, 1, None, f"[{RECORD},{record}]".encode()), (2, 1, 1, 2, None, f'{{"data":[{record}]}}'.encode())]
    parsed = shred.parse_grid_pages(spark.createDataFrame(pages, schema))
    assert "from_json" in parsed._jdf.queryExecution().optimizedPlan().toString()  # no variant is cast for each number
    found = [(r.reason, [x.value for x in r.records]) for r in parsed.orderBy("page_id").collect()]
    assert found == ([("bad_record", [])] * 2 if number == "bad" else [(None, [1.0, number]), (None, [number])])


@pytest.mark.parametrize("after,reason", [("", None), ("<oops>", "not_parseable"), ("text", "not_parseable"), ("<!-- </w:FeatureCollection> -->", None)])
def test_weather_documents(spark, after, reason):
    member = "<w:member><b:BsWfsElement><b:Time>2024-01-01T00:00:00Z</b:Time><b:ParameterName>T</b:ParameterName><b:ParameterValue>1</b:ParameterValue></b:BsWfsElement></w:member>"
    payload = f"<w:FeatureCollection xmlns:w='w' xmlns:b='b'>{member}</w:FeatureCollection>{after}"
    schema = "doc_id long, request_id long, station_id long, fetched_at timestamp, payload binary"
    parsed = shred.parse_weather_documents(spark.createDataFrame([(1, 1, 1, None, payload.encode())], schema))
    assert parsed.select("reason").first()[0] == reason


def test_pages_followed_by_other_text_state_no_last_page(spark):
    pages = [(1, 1, 5, 1, None, b'{"data":[],"pagination":{"lastPage":3}} junk'), (2, 2, 5, 1, None, b'{"data":[],"pagination":{"lastPage":3}}')]
    grid = spark.createDataFrame(pages, "page_id long, request_id long, dataset_id int, page int, fetched_at timestamp, payload binary")
    assert [r.request_id for r in archive.grid_request_archive(grid).collect()] == [2]
    requests = spark.createDataFrame([(i, "fingrid", 5, None, None, None) for i in (1, 2)], schemas.FETCH_REQUESTS)
    none = [spark.createDataFrame([], s) for s in (schemas.PRICE_DOCUMENTS, schemas.WEATHER_DOCUMENTS)]
    assert [r.request_id for r in archive.retry_failed_requests(requests, none[0], grid, none[1]).collect()] == [2]


@pytest.mark.parametrize("text", [
    "2024-02-29T23:59:59.123Z", "2024-02-29T23:59:59Z", "2024-02-29T23:59Z", "2024-02-29T23:59:59+02:00", " 2024-02-29T23:59:59Z ",
    "2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:60Z", "2024-01-01 00:00:00Z", "2024-01-01T00:00:00", "2024-01-01", "0000-01-01T00:00:00Z", "",
    "2024-01-01T00:00:00Z\n",
])
def test_instants_are_read_as_the_pattern_says(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    by_pattern = F.try_to_timestamp(F.trim("t"), F.lit(ISO_INSTANT_PATTERN))
    assert row.select(parse_instant("t").eqNullSafe(by_pattern)).first()[0]


def test_a_page_is_parsed_once(spark):
    schema = "page_id long, request_id long, dataset_id int, page int, fetched_at timestamp, payload binary"
    pages = spark.createDataFrame([(1, 1, 1, 1, None, f"[{RECORD}]".encode())], schema)
    for rows in (shred.parse_grid_pages(pages), archive.grid_request_archive(pages)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count('"end"]') == 1
