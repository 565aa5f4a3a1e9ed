"""Runnable jobs: each takes a Spark session and a table folder.

The table folder holds the stored raw tables (``prices``, ``generation``,
``weather``, ``stations``), the request log (``fetch_requests``) and the
payload archives (``price_documents``, ``grid_pages``,
``weather_documents``) as Parquet.  Every job returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.timecols import utc_wall_clock
from voltlake.operators import shred
from voltlake.plans import analytics, archive, audit, backfill, feeds, forecast, ingest, models, publish, queue, rawtables, revisions
from voltlake.session import state_root, use_utc, written
from voltlake.sources import tables, versions
from voltlake.streaming import gold, loads


def lasting(spark: SparkSession, folder: str, name: str) -> str:
    """Where the jobs keep the tables that they write for a table folder.

    The place is ``<shared folder>/tables/<key of the table folder>/<name>``; every run
    finds what earlier runs wrote there.
    """
    return f"{state_root(spark)}/tables/{loads.location_key(folder)}/{name}"


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "prices": tables.prices(spark, folder),
        "generation": tables.generation(spark, folder),
        "weather": tables.weather(spark, folder),
    }


def _gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return models.gold_from_raw(
        tables.prices(spark, folder), tables.generation(spark, folder), tables.weather(spark, folder)
    )


def stg_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices: stored prices with Helsinki wall-clock time."""
    use_utc(spark)
    return models.stg_prices(tables.prices(spark, folder))


def stg_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Silver grid intervals with local start time and series label."""
    use_utc(spark)
    return models.stg_generation(tables.generation(spark, folder))


def stg_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Silver weather: four parameters pivoted wide per station and instant."""
    use_utc(spark)
    return models.stg_weather(tables.weather(spark, folder))


def fact_price(spark: SparkSession, folder: str) -> DataFrame:
    """Gold hourly mean price."""
    return _gold(spark, folder)["fact_price"]


def fact_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Gold hourly mean MW per series."""
    return _gold(spark, folder)["fact_generation"]


def fact_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Gold hourly weather per station."""
    return _gold(spark, folder)["fact_weather"]


def pivot_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly generation with one column per known series."""
    use_utc(spark)
    return models.pivot_generation(models.stg_generation(tables.generation(spark, folder)))


def weather_across_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean of station hourly means."""
    use_utc(spark)
    fw = models.fact_weather(models.stg_weather(tables.weather(spark, folder)))
    return models.weather_across_stations(fw)


def mart_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly mart: price spine with generation and weather alongside."""
    return _gold(spark, folder)["mart_hourly"]


# ---------------------------------------------------------------- payloads


def _price_documents(spark: SparkSession, folder: str) -> DataFrame:
    return shred.spread_payloads(tables.price_documents(spark, folder), "doc_id")


def _grid_pages(spark: SparkSession, folder: str) -> DataFrame:
    return shred.spread_payloads(tables.grid_pages(spark, folder), "page_id")


def _weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    return shred.spread_payloads(tables.weather_documents(spark, folder), "doc_id")


def shred_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed price point of usable documents, before expansion."""
    use_utc(spark)
    points = shred.price_points(shred.parse_price_documents(_price_documents(spark, folder)))
    return points.select(
        "doc_id", "period_index", "point_index", "period_start", "period_end", "resolution_minutes", "position", "price"
    )


def expand_price_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Price points forward-filled onto each period's slot grid."""
    use_utc(spark)
    return ingest.price_slots(_price_documents(spark, folder)).select("doc_id", "period_index", "time", "price")


def shred_grid_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of usable grid pages, tagged with the requested dataset."""
    use_utc(spark)
    return ingest.generation_records(_grid_pages(spark, folder)).select(
        "page_id", "request_id", "dataset_id", "page", "ordinal", "start_time", "end_time", "value"
    )


def shred_weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Long observation rows of usable weather documents, tagged with the requested station."""
    use_utc(spark)
    return ingest.weather_rows(_weather_documents(spark, folder)).select(
        "doc_id", "member_index", "station_id", "time", "parameter_name", "parameter_value"
    )


def _validation(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validate_payloads(
        _price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder)
    )


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Usability, first failing reason and yielded rows of every archived payload.

    The unusable ones are published as the table ``quarantine``, replacing the last one.
    """
    use_utc(spark)
    validation = written(_validation(spark, folder), "validation")
    versions.replace(validation.filter("NOT usable"), lasting(spark, folder, "quarantine"))
    return validation.select("source", "payload_id", "usable", "reason", "rows")


def parsed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads archived and rows parsed per request."""
    use_utc(spark)
    return ingest.parsed_row_counts(tables.fetch_requests(spark, folder), _validation(spark, folder))



def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable payloads per source, reason and fetch date."""
    use_utc(spark)
    return ingest.quarantine_summary(_validation(spark, folder))

def check_load_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key and length constraints of each feed's shredded rows, checked before a load."""
    use_utc(spark)
    return ingest.check_load_constraints(
        _price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder)
    )


def batch_hours(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hours touched by the archived payloads, per feed."""
    use_utc(spark)
    return ingest.batch_hours(_price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder))


def ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after loading every archived price document."""
    return tables.prices(spark, folder).unionByName(load_prices(spark, folder))


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price rows a load of the archive appends."""
    use_utc(spark)
    return feeds.load_archive("prices", _price_documents(spark, folder), tables.prices(spark, folder), lasting(spark, folder, "raw"))


def ingest_generation(spark: SparkSession, folder: str) -> DataFrame:
    """The generation table after loading every archived grid page."""
    return tables.generation(spark, folder).unionByName(load_generation(spark, folder))


def load_generation(spark: SparkSession, folder: str) -> DataFrame:
    """The generation rows a load of the archive appends."""
    use_utc(spark)
    return feeds.load_archive("generation", _grid_pages(spark, folder), tables.generation(spark, folder), lasting(spark, folder, "raw"))


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table after loading every archived weather document."""
    return tables.weather(spark, folder).unionByName(load_weather(spark, folder))


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather rows a load of the archive appends."""
    use_utc(spark)
    return feeds.load_archive("weather", _weather_documents(spark, folder), tables.weather(spark, folder), lasting(spark, folder, "raw"))


# ---------------------------------------------------------------- analytics


def fact_generation_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean MW per grid dataset, unlabelled datasets kept apart."""
    use_utc(spark)
    return analytics.fact_generation_by_dataset(tables.generation(spark, folder))


def fact_weather_long(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean of every weather parameter per station, long form."""
    use_utc(spark)
    return analytics.fact_weather_long(tables.weather(spark, folder))


def missing_price_hours(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hours inside the stored price range without a price."""
    use_utc(spark)
    return analytics.missing_price_hours(tables.prices(spark, folder))


def generation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a known generation series has no interval."""
    use_utc(spark)
    return analytics.generation_gaps(tables.generation(spark, folder))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Series dimension of the stored grid datasets."""
    use_utc(spark)
    return analytics.series_summary(tables.generation(spark, folder))


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension with observation span and volume."""
    use_utc(spark)
    return analytics.station_summary(tables.stations(spark, folder), tables.weather(spark, folder))


def hour_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Hour dimension over the stored price range."""
    use_utc(spark)
    return analytics.hour_calendar(tables.prices(spark, folder))


def daily_local_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per Helsinki calendar day."""
    use_utc(spark)
    return analytics.daily_local_price_stats(models.stg_prices(tables.prices(spark, folder)))


def wind_forecast_error_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy of the wind forecast against measured wind output."""
    use_utc(spark)
    stg = models.labelled_only(models.stg_generation(tables.generation(spark, folder)))
    return analytics.wind_forecast_error_daily(models.pivot_generation(stg))


def capacity_weighted_wind_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly wind speed weighted by station wind capacity."""
    use_utc(spark)
    fw = models.fact_weather(models.stg_weather(tables.weather(spark, folder)))
    return analytics.capacity_weighted_wind_speed(fw, tables.stations(spark, folder))


def price_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of hourly mart measures."""
    return analytics.price_weather_correlation(mart_hourly(spark, folder))


def wind_capture_price(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price earned by wind power and paid by consumption."""
    return analytics.wind_capture_price(fact_price(spark, folder), pivot_generation(spark, folder))


def low_price_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of hours with prices at or below zero."""
    return analytics.low_price_episodes(tables.prices(spark, folder), pivot_generation(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve declared data tests on the silver models."""
    use_utc(spark)
    return publish.quality_report(
        tables.prices(spark, folder), tables.generation(spark, folder), tables.weather(spark, folder)
    )


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver views, rebuild facts and mart, report row counts.

    The tables are published together as a version of ``gold``, once all are written.
    """
    use_utc(spark)
    return _publish_gold(spark, _stored(spark, folder), lasting(spark, folder, "gold"))


def _publish_gold(spark: SparkSession, raw: dict[str, DataFrame], table: str) -> DataFrame:
    version = versions.new_version(table)
    counts = publish.build_gold(spark, raw["prices"], raw["generation"], raw["weather"], version)
    versions.publish(spark, table, version)
    return counts


# ---------------------------------------------------------------- archive


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Price times whose stored and archived prices disagree."""
    use_utc(spark)
    return revisions.price_revisions(_price_documents(spark, folder), tables.prices(spark, folder))


def discarded_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Grid keys whose stored and archived values disagree."""
    use_utc(spark)
    return revisions.discarded_revisions(_grid_pages(spark, folder), tables.generation(spark, folder))


def bronze_record_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Archived records per distinct interval, per grid dataset."""
    use_utc(spark)
    return revisions.bronze_record_redundancy(_grid_pages(spark, folder))


def reconcile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys that the archive confirms, contradicts or lacks, and archived keys not loaded, per day."""
    use_utc(spark)
    return audit.reconcile_raw_tables(
        _price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder), **_stored(spark, folder)
    )


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its time a value first reaches the archive, per dataset or station."""
    use_utc(spark)
    return audit.arrival_delay(_price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads whose bytes repeat an earlier payload of the same source."""
    return archive.duplicate_payloads(
        tables.price_documents(spark, folder), tables.grid_pages(spark, folder), tables.weather_documents(spark, folder)
    )


def retry_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose responses are missing or incomplete in the archive."""
    use_utc(spark)
    return archive.retry_failed_requests(
        tables.fetch_requests(spark, folder),
        tables.price_documents(spark, folder),
        tables.grid_pages(spark, folder),
        tables.weather_documents(spark, folder),
    )


def grid_request_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid request's records as one JSON array in page order."""
    return archive.grid_request_archive(_grid_pages(spark, folder))


def archive_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive as a bronze table partitioned by source and fetch date.

    Every table folder has a bronze table of its own under the shared folder,
    because payload ids are unique only within one.
    """
    use_utc(spark)
    return archive.archive_payloads(
        spark,
        tables.price_documents(spark, folder),
        tables.grid_pages(spark, folder),
        tables.weather_documents(spark, folder),
        f"{state_root(spark)}/bronze/{loads.location_key(folder)}",
    )


def rebuild_raw_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess every archived payload into fresh raw tables.

    The three tables and the quarantine are published together as a version of
    ``rebuild``, which replaces the last one.
    """
    use_utc(spark)
    table = lasting(spark, folder, "rebuild")
    version = versions.new_version(table)
    counts = archive.rebuild_raw_from_bronze(
        spark, _price_documents(spark, folder), _grid_pages(spark, folder), _weather_documents(spark, folder), version
    )
    versions.publish(spark, table, version)
    return counts


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Time ranges per source and entity that no archived request covers."""
    return backfill.uncovered_ranges(tables.fetch_requests(spark, folder), retry_failed_requests(spark, folder))


# ---------------------------------------------------------------- raw tables


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the lasting raw tables from the stored rows, and describe their columns."""
    use_utc(spark)
    stored = _stored(spark, folder)
    for name, rows in stored.items():
        rawtables.create(lasting(spark, folder, "raw"), name, rows)
    return rawtables.describe(stored)


def compact_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the stored raw tables by month, and describe the months."""
    use_utc(spark)
    root, months = lasting(spark, folder, "compacted"), []
    for name, rows in _stored(spark, folder).items():
        rawtables.create(root, name, rows)
        months.append(rawtables.compact(spark, root, name))
    return reduce(DataFrame.unionByName, months)


# ---------------------------------------------------------------- forecast


def wind_production_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Wind production predicted from weather for the latest fifth of the labelled hours."""
    use_utc(spark)
    stg = models.labelled_only(models.stg_generation(tables.generation(spark, folder)))
    fw = models.fact_weather(models.stg_weather(tables.weather(spark, folder)))
    examples = forecast.wind_examples(
        models.pivot_generation(stg),
        analytics.capacity_weighted_wind_speed(fw, tables.stations(spark, folder)),
        models.weather_across_stations(fw),
    )
    return forecast.forecast(examples)


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly prices predicted a day ahead for the latest fifth of the priced hours."""
    return forecast.price_forecast(mart_hourly(spark, folder))


# ---------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, folder: str, name: str) -> str:
    return f"{state_root(spark)}/streams/{loads.location_key(folder)}/{name}"


def _archive_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    feed = loads.FEEDS[name]
    return loads.archive_stream(spark, feed, tables.stream_location(spark, folder, feed.archive))


def _stream_load(spark: SparkSession, folder: str, name: str, starting: DataFrame) -> DataFrame:
    use_utc(spark)
    where = loads.StreamLocations.under(_stream_root(spark, folder, name), name)
    return loads.run_to_end(spark, loads.FEEDS[name], _archive_stream(spark, folder, name), starting, where)


def stream_ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the price archive into the price table; returns the table as loaded.

    State (table folders, quarantine, checkpoint) lives under the session's
    shared checkpoint folder, one set per archive folder, so a second run
    resumes where the first stopped.
    """
    return _stream_load(spark, folder, "prices", tables.prices(spark, folder))


def stream_ingest_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the grid page archive into the generation table."""
    return _stream_load(spark, folder, "generation", tables.generation(spark, folder))


def stream_ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the weather document archive into the weather table."""
    return _stream_load(spark, folder, "weather", tables.weather(spark, folder))


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all three archives, loading raw tables and refreshing touched gold hours.

    Returns the hourly mart as refreshed.
    """
    use_utc(spark)
    root = _stream_root(spark, folder, "gold_refresh")
    payloads = gold.envelopes(*[_archive_stream(spark, folder, name) for name in ("prices", "generation", "weather")])
    starting = {
        "prices": tables.prices(spark, folder),
        "generation": tables.generation(spark, folder),
        "weather": tables.weather(spark, folder),
    }
    gold.start_refresh(spark, payloads, starting, root).awaitTermination()
    gold.ensure_built(spark, root)
    return gold.read_gold(spark, root, "mart_hourly")


# ---------------------------------------------------------------- queued requests


def _fetched(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Send the queued requests of one feed and archive what was received."""
    use_utc(spark)
    feed, responses = loads.FEEDS[name], tables.read_table(spark, folder, "provider_responses")
    requests = tables.read_table(spark, folder, "queued_requests").filter(F.col("source") == feed.source)
    asked = queue.asked_pages(requests, responses)
    queue.archive_responses(asked, responses, feed, lasting(spark, folder, "fetched"))
    return asked


def fetch_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the queued price requests from the recorded provider and archive the documents."""
    bound = lambda c: F.date_format(utc_wall_clock(c), "yyyyMMddHHmm")
    return _fetched(spark, folder, "prices").select(
        "request_id", bound("start_time").alias("period_start"), bound("end_time").alias("period_end"), "status", "archived", "payload_bytes"
    )


def fetch_grid_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every page of the queued grid requests from the recorded provider and archive the pages."""
    return _fetched(spark, folder, "generation").select(
        "request_id", F.col("entity_id").cast("int").alias("dataset_id"), "page", "status", "archived", "payload_bytes"
    )


def fetch_weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the queued weather requests from the recorded provider and archive the documents."""
    bound = lambda c: F.date_format(utc_wall_clock(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return _fetched(spark, folder, "weather").select(
        "request_id", F.col("entity_id").alias("station_id"), bound("start_time").alias("range_start"),
        bound("end_time").alias("range_end"), "status", "archived", "payload_bytes",
    )


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Work off all queued requests: fetch, archive, parse and load; rows parsed and added per request."""
    use_utc(spark)
    return queue.ingest_queue(
        tables.read_table(spark, folder, "queued_requests"),
        tables.read_table(spark, folder, "provider_responses"),
        _stored(spark, folder),
        lasting(spark, folder, "fetched"),
    )


def refresh_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: work off the queue, rebuild gold from the grown raw tables, test them, return the mart.

    A run that stopped can be repeated: what it archived, loaded or published stays,
    and the rest follows.  Failing data tests are reported in ``quality_report``.
    """
    ingest_feed(spark, folder)
    root = lasting(spark, folder, "fetched")
    raw = {name: rawtables.read(spark, root, name) for name in schemas.RAW_TABLES}
    _publish_gold(spark, raw, f"{root}/gold")
    versions.replace(publish.quality_report(**raw), f"{root}/quality_report")
    return spark.read.parquet(f"{versions.current_version(spark, f'{root}/gold')}/mart_hourly")
