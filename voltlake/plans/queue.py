"""Work off queued requests against a recorded provider: fetch, archive, parse and load.

The recorded provider is a table of responses by request and page.  It stands for the
network wherever a run must be repeatable.  Every step can be repeated: a response is
archived once, and a key is loaded once, so a run that stopped is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.operators import firstwins
from voltlake.operators.shred import json_document
from voltlake.plans import ingest, rawtables
from voltlake.session import written
from voltlake.sources import tables, versions
from voltlake.streaming.loads import FEEDS, Feed
from voltlake.vocabulary import SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

# Arrival order of the rows that one run fetches.
ORDER = {
    "prices": ("request_id", "period_index", "slot"),
    "generation": ("request_id", "page", "ordinal"),
    "weather": ("request_id", "member_index"),
}


def asked_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every page that the requests ask the provider for, with what it answered.

    Prices and weather have one page.  For the grid, page 1 is asked for, and the next
    one as long as a page was received and states a ``lastPage`` beyond itself.  Pages
    without an answer have a null ``status``.  Requests of unknown sources, and grid or
    weather requests without an entity, cannot be sent and give no rows.
    """
    sendable = (F.col("source") == SOURCE_PRICES) | (
        F.col("source").isin(SOURCE_GRID, SOURCE_WEATHER) & F.col("entity_id").isNotNull()
    )
    received = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    last_page = F.try_variant_get(json_document(F.col("body")), "$.pagination.lastPage", "bigint")
    # Narrow columns only, so that bodies are parsed once and not shuffled.
    pages = written(
        responses.select(
            "request_id", "page", "status", received.alias("archived"), F.octet_length("body").cast("long").alias("bytes"),
            F.when(received, last_page).alias("last_page"),
        ),
        "responses",
    )
    leads_on = pages.filter("archived AND last_page > page AND page >= 1")
    # The run of pages 1, 2, 3 ... that each lead on; the first gap ends it.
    unbroken = leads_on.groupBy("request_id").agg(F.array_sort(F.collect_set("page")).alias("pages")).select(
        "request_id", F.size(F.filter("pages", lambda page, i: page == i + 1)).alias("followed")
    )
    asked = requests.filter(sendable).join(unbroken, "request_id", "left").withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.when(F.col("source") == SOURCE_GRID, F.coalesce("followed", F.lit(0)) + 1).otherwise(1)))
    )
    answered = asked.drop("followed").join(pages, ["request_id", "page"], "left")
    return written(
        answered.withColumn("archived", F.coalesce("archived", F.lit(False))).withColumn("payload_bytes", F.when(F.col("archived"), F.col("bytes"))).drop("bytes"),
        "asked-pages",
    )


def archive_responses(asked: DataFrame, responses: DataFrame, feed: Feed, root: str) -> DataFrame:
    """Add the successful bodies of one feed to its archive under ``root``, unchanged; returns the archive.

    A body that the archive has already, by request and page, is not added again.
    """
    spark, path = asked.sparkSession, tables.table_path(root, feed.archive)
    tables.create_table_if_absent(spark, path, feed.archive_schema)
    archived = spark.read.schema(feed.archive_schema).parquet(path)
    keys = ["request_id", "page"] if "page" in archived.columns else ["request_id"]
    wanted = asked.filter(F.col("archived") & (F.col("source") == feed.source)).join(archived.select(*keys), keys, "left_anti")
    bodies = wanted.join(responses.select("request_id", "page", F.col("body").alias("payload")), ["request_id", "page"])
    known = {
        feed.payload_id: F.abs(F.xxhash64("source", "request_id", "page")),
        "dataset_id": F.col("entity_id").cast("int"),
        "station_id": F.col("entity_id"),
        "fetched_at": F.current_timestamp(),
    }
    rows = bodies.select(*(known.get(c, F.col(c)).alias(c) for c in feed.archive_schema.fieldNames()))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(feed.archive_schema).parquet(path)


def _load(feed: Feed, payloads: DataFrame, stored: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load one feed's payloads; rows parsed and new keys brought, per request."""
    parsed = written(feed.parse(payloads), f"parsed-{feed.table}")
    verdicts = ingest.verdicts(feed.source, parsed)
    versions.replace(verdicts.filter(~F.col("usable")), f"{root}/quarantine_{feed.table}")
    rows = feed.explode(parsed).withColumn("brought_by", F.col("request_id"))
    first = firstwins.earliest_per_key(rows, feed.keys, ORDER[feed.table], (*feed.values, "brought_by"))
    new = written(firstwins.new_rows(written(first, "arrivals"), stored, feed.keys, feed.time), "new-keys")
    rawtables.create(root, feed.table, stored)
    rawtables.add_new_keys(new.select(*feed.columns), root, feed.table)
    return (
        verdicts.groupBy("request_id").agg(F.sum("rows").alias("rows_parsed")),
        new.groupBy(F.col("brought_by").alias("request_id")).agg(F.count(F.lit(1)).alias("rows_added")),
    )


def ingest_queue(requests: DataFrame, responses: DataFrame, stored: dict[str, DataFrame], root: str) -> DataFrame:
    """Fetch all requests, archive the responses and load new keys; what each request brought.

    A request is ``fetched`` when every page it needs was received; only then are its
    payloads parsed.  ``rows_added`` counts the keys that are not in ``stored`` and that
    no request with a smaller id brings.  The raw tables under ``root`` start as copies
    of ``stored`` and grow by those keys; unusable payloads are listed in ``quarantine_``
    tables.  With no requests, the raw tables are created and nothing is added.
    """
    asked = asked_pages(requests, responses)
    whole = F.col("archived") & ((F.col("source") != SOURCE_GRID) | F.col("last_page").isNotNull())
    fetched = written(asked.groupBy("request_id").agg(F.bool_and(whole).alias("fetched")).filter("fetched"), "fetched")
    counts = []
    for name, feed in FEEDS.items():
        payloads = archive_responses(asked, responses, feed, root).join(fetched, "request_id", "left_semi")
        counts.append(_load(feed, payloads, stored[name], root))
    parsed, added = (reduce(DataFrame.unionByName, part) for part in zip(*counts))
    result = requests.select("request_id", "source")
    for part in (fetched, parsed, added):
        result = result.join(part, "request_id", "left")
    return result.select(
        "request_id",
        "source",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
    )
