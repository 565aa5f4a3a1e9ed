"""One feed end to end: fetch, archive, parse and load into a stored raw table.

:func:`append_new_keys` is the sink of every load: it creates the raw table
when absent and appends only keys the table lacks, in one job whose output
is committed at once, so a failed load leaves the table as it was and a
repeated load adds nothing.  :func:`ingest_feed` runs one feed's requests
through the fetcher, the archive, the shredder and that sink, and reports
the rows parsed per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.operators import firstwins
from voltlake.plans import ingest, rawtables
from voltlake.session import state_root, written
from voltlake.sources import fetch, tables, versions
from voltlake.streaming.loads import FEEDS
from voltlake.vocabulary import SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

# Source -> (archive table, raw table).
FEED_TABLES = {
    SOURCE_PRICES: ("price_documents", "prices"),
    SOURCE_GRID: ("grid_pages", "generation"),
    SOURCE_WEATHER: ("weather_documents", "weather"),
}


def append_new_keys(spark: SparkSession, first_arrivals: DataFrame, table_path: str, name: str) -> int:
    """Append the rows whose key the raw table ``name`` at ``table_path`` lacks; returns how many."""
    schema, keys = schemas.RAW_TABLES[name]
    state_root(spark)
    tables.create_table_if_absent(spark, table_path, schema)
    stored = tables.read_raw_table(spark, table_path, name)
    arrivals = written(first_arrivals.select(*schema.fieldNames()), "arrivals")
    added = firstwins.new_rows(arrivals, stored, keys, rawtables.TIME_COLUMNS[name])
    # Fixed before writing: evaluated again afterwards, the anti-join would
    # see the rows just appended and count none.
    added = added.checkpoint(eager=True)
    added.write.mode("append").parquet(table_path)
    return added.count()


def _first_arrivals(source: str, payloads: DataFrame) -> DataFrame:
    if source == SOURCE_PRICES:
        return ingest.first_prices(ingest.price_slots(payloads))
    if source == SOURCE_GRID:
        return ingest.first_generation(ingest.generation_records(payloads))
    return ingest.first_weather(ingest.weather_rows(payloads))


def _validated(source: str, payloads: DataFrame) -> DataFrame:
    """Usability and row count of each payload of one source."""
    spark = payloads.sparkSession
    archives = {
        SOURCE_PRICES: spark.createDataFrame([], schemas.PRICE_DOCUMENTS),
        SOURCE_GRID: spark.createDataFrame([], schemas.GRID_PAGES),
        SOURCE_WEATHER: spark.createDataFrame([], schemas.WEATHER_DOCUMENTS),
    }
    archives[source] = payloads
    return ingest.validate_payloads(archives[SOURCE_PRICES], archives[SOURCE_GRID], archives[SOURCE_WEATHER])


def load_archive(name: str, payloads: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Load archived payloads into the lasting raw table ``name`` under ``root``; the rows new to ``stored``.

    The table starts as a copy of ``stored`` and gets each new key once, however often
    the load is repeated.  Payloads that could not be used are listed with their reason
    in the table ``quarantine_<name>``, and the payloads and rows of every request in
    ``parsed_counts_<name>``; both describe the last load.  Payloads are parsed once.
    """
    feed = FEEDS[name]
    parsed = written(feed.parse(payloads), f"parsed-{name}")
    validation = ingest.verdicts(feed.source, parsed)
    versions.replace(validation.filter("NOT usable"), f"{root}/quarantine_{name}")
    counts = validation.groupBy("request_id").agg(F.count(F.lit(1)).alias("payloads"), F.sum("rows").alias("rows_parsed"))
    versions.replace(counts, f"{root}/parsed_counts_{name}")
    first = firstwins.earliest_per_key(feed.explode(parsed), feed.keys, feed.order, feed.values)
    arrivals = written(first.select(*stored.columns), "arrivals")
    added = written(firstwins.new_rows(arrivals, stored, feed.keys, feed.time).select(*stored.columns), "new-keys")
    rawtables.create(root, name, stored)
    rawtables.add_new_keys(added, root, name)
    return added


def ingest_feed(
    spark: SparkSession,
    requests: DataFrame,
    source: str,
    archive_folder: str,
    raw_folder: str,
    transport: fetch.Transport = fetch.http_transport,
    credentials: fetch.Credentials = fetch.Credentials(),
) -> DataFrame:
    """Fetch the feed's requests, archive the responses, load new keys; rows parsed per request.

    Only the payloads fetched by this run are shredded: they are read back
    from the archive by request id, so what is loaded is exactly what was
    archived.
    """
    archive_name, raw_name = FEED_TABLES[source]
    archive_path = tables.table_path(archive_folder, archive_name)
    mine = requests.filter(F.col("source") == F.lit(source)).select("request_id", "source")
    fetch.fetch_and_archive(requests, source, archive_path, transport, credentials)
    fetched = spark.read.parquet(archive_path).join(mine.select("request_id"), "request_id", "left_semi")
    append_new_keys(spark, _first_arrivals(source, fetched), tables.table_path(raw_folder, raw_name), raw_name)
    validation = _validated(source, fetched)
    return ingest.parsed_row_counts(mine, validation)
