"""Jobs over the payload archive itself: publish, deduplicate, retry, rebuild.

* :func:`bronze_rows` / :func:`archive_payloads` publish every archived
  payload as one bronze table partitioned by source and UTC fetch date,
  append-only and idempotent.
* :func:`duplicate_payloads` finds byte-identical repeats within a source.
* :func:`retry_failed_requests` lists requests whose responses are missing
  or incomplete.
* :func:`grid_request_archive` rebuilds each grid request's single JSON
  array of records.
* :func:`rebuild_raw_from_bronze` reprocesses the whole archive into fresh
  raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.timecols import utc_date, utc_wall_clock
from voltlake.operators import shred
from voltlake.plans import ingest
from voltlake.session import state_root, written
from voltlake.sources import tables
from voltlake.vocabulary import ARCHIVE_EXTENSIONS, SOURCE_GRID, SOURCE_PRICES, SOURCE_WEATHER

BRONZE_COLUMNS = (
    "source",
    "payload_id",
    "request_id",
    "entity_id",
    "fetched_at",
    "fetch_date",
    "archive_path",
    "payload_bytes",
)
BRONZE_PARTITIONS = ("source", "fetch_date")


def _payloads(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """All archived payloads as ``source, payload_id, request_id, entity_id, fetched_at, payload``."""
    prices = price_documents.select(
        F.lit(SOURCE_PRICES).alias("source"),
        F.col("doc_id").alias("payload_id"),
        "request_id",
        F.lit(None).cast("bigint").alias("entity_id"),
        "fetched_at",
        "payload",
    )
    grid = grid_pages.select(
        F.lit(SOURCE_GRID).alias("source"),
        F.col("page_id").alias("payload_id"),
        "request_id",
        F.col("dataset_id").cast("bigint").alias("entity_id"),
        "fetched_at",
        "payload",
    )
    weather = weather_documents.select(
        F.lit(SOURCE_WEATHER).alias("source"),
        F.col("doc_id").alias("payload_id"),
        "request_id",
        F.col("station_id").cast("bigint").alias("entity_id"),
        "fetched_at",
        "payload",
    )
    return reduce(DataFrame.unionByName, [prices, grid, weather])


def archive_path(source: F.Column, fetched_at: F.Column) -> F.Column:
    """``<source>/YYYY/MM/DD/<source>_YYYYMMDDTHHMMSSZ.<ext>`` from the UTC fetch time.

    The wall-clock reading is taken in UTC explicitly, so the path does not
    depend on the session time zone; fractions of a second are dropped.
    """
    wall = utc_wall_clock(fetched_at)
    extensions = F.create_map(*[F.lit(x) for pair in ARCHIVE_EXTENSIONS.items() for x in pair])
    extension = F.element_at(extensions, source)
    return F.concat(
        source,
        F.lit("/"),
        F.date_format(wall, "yyyy/MM/dd"),
        F.lit("/"),
        source,
        F.lit("_"),
        F.date_format(wall, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit("."),
        extension,
    )


def bronze_rows(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """Bronze rows of every archived payload, payload bytes included and unchanged."""
    payloads = _payloads(price_documents, grid_pages, weather_documents)
    return payloads.select(
        "source",
        "payload_id",
        "request_id",
        "entity_id",
        "fetched_at",
        utc_date("fetched_at").alias("fetch_date"),
        archive_path(F.col("source"), F.col("fetched_at")).alias("archive_path"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )


def archive_payloads(
    spark: SparkSession,
    price_documents: DataFrame,
    grid_pages: DataFrame,
    weather_documents: DataFrame,
    target: str | None = None,
) -> DataFrame:
    """Publish the archive as a bronze table and return its rows (without payload bytes).

    With ``target`` the rows whose ``(source, payload_id)`` the table at
    ``target`` lacks are appended, partitioned by source and fetch date, and
    the whole table is read back; a rerun on the same input appends nothing.
    The append is a single job, committed all at once, so a failed run leaves
    the table as it was and can simply be repeated.  A payload keeps its fetch
    date, so only the dates that the rows span are looked up.  Without
    ``target`` the rows are returned as a plan.
    """
    rows = bronze_rows(price_documents, grid_pages, weather_documents)
    if target is None:
        return rows.select(*BRONZE_COLUMNS)
    target = target.rstrip("/")
    if tables.path_exists(spark, target):
        # Ids alone tell what is new; only then do payloads meet a table, usually a small one that is broadcast.
        key = ["source", "payload_id"]
        first, last = rows.agg(F.min("fetch_date"), F.max("fetch_date")).first()
        present = spark.read.parquet(target).filter(F.col("fetch_date").between(F.lit(first), F.lit(last)))
        rows = rows.join(written(rows.select(*key).join(present.select(*key), key, "left_anti"), "new-payloads"), key, "left_semi")
    rows.write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(target)
    return spark.read.parquet(target).select(*BRONZE_COLUMNS)


def duplicate_payloads(price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame) -> DataFrame:
    """Payloads whose bytes repeat a payload of the same source with a smaller id.

    Payload bytes are by far the widest data, so they cross the network
    once, and combined: grouping by ``(source, SHA-256, length, bytes)`` with
    ``min(id)`` and ``count`` is a partial aggregate, so equal payloads inside
    a task collapse to one row before the shuffle.  The result, one narrow
    row per repeated digest, is checkpointed to the shared folder, so the
    archive is grouped once however often the result is read.  Ids then
    meet their group by digest, moving no bytes.  A digest that stands for
    one byte string identifies it exactly; only if some digest is shared by
    different byte strings (never observed for SHA-256) are those payloads
    matched on their bytes.
    """
    state_root(price_documents.sparkSession)
    payloads = _payloads(price_documents, grid_pages, weather_documents).select(
        "source", "payload_id", "payload", F.sha2("payload", 256).alias("_digest"), F.octet_length("payload").alias("_len")
    )
    digest = ["source", "_digest", "_len"]
    variants = payloads.groupBy(*digest, "payload").agg(
        F.min("payload_id").alias("original_payload_id"), F.count(F.lit(1)).alias("_n")
    )
    repeated = (
        variants.groupBy(*digest)
        .agg(
            F.count(F.lit(1)).alias("_variants"),
            F.min("original_payload_id").alias("original_payload_id"),
            F.sum("_n").alias("_n"),
        )
        .filter(F.col("_n") > 1)
        .checkpoint(eager=True)
    )
    keys = payloads.select("source", "payload_id", *digest[1:])
    single = repeated.filter(F.col("_variants") == 1).select(*digest, "original_payload_id")
    matched = keys.join(single, digest).select("source", "payload_id", "original_payload_id")
    shared = repeated.filter(F.col("_variants") > 1).select(*digest)
    if not shared.isEmpty():
        colliding = payloads.join(shared, digest, "left_semi")
        originals = colliding.groupBy(*digest, "payload").agg(F.min("payload_id").alias("original_payload_id"))
        by_bytes = colliding.join(originals, [*digest, "payload"])
        matched = matched.unionByName(by_bytes.select("source", "payload_id", "original_payload_id"))
    return matched.filter(F.col("payload_id") > F.col("original_payload_id"))


def retry_failed_requests(
    requests: DataFrame, price_documents: DataFrame, grid_pages: DataFrame, weather_documents: DataFrame
) -> DataFrame:
    """Requests whose responses are missing or incomplete in the archive.

    A price or weather request is archived when any document carries its
    request id.  A grid request is archived when every page from 1 to ``n``
    is present, ``n`` being the largest ``pagination.lastPage`` its
    object-form pages state (1 when none does).  Payload content is not
    judged beyond reading ``lastPage``.
    """
    columns = ("request_id", "source", "entity_id", "start_time", "end_time", "requested_at")
    last_page = F.try_variant_get(shred.json_document(F.col("payload")), "$.pagination.lastPage", "bigint")
    pages = grid_pages.select("request_id", F.col("page").cast("bigint").alias("page"), last_page.alias("_last"))
    per_page = pages.groupBy("request_id", "page").agg(F.max("_last").alias("_last"))
    needed = per_page.groupBy("request_id").agg(F.coalesce(F.max("_last"), F.lit(1)).alias("_n"))
    present = (
        per_page.join(needed, "request_id")
        .groupBy("request_id", "_n")
        .agg(F.count_if((F.col("page") >= 1) & (F.col("page") <= F.col("_n"))).alias("_have"))
    )
    grid_done = present.filter(F.col("_have") >= F.col("_n")).select(
        F.lit(SOURCE_GRID).alias("source"), "request_id"
    )
    done = reduce(
        DataFrame.unionByName,
        [
            price_documents.select(F.lit(SOURCE_PRICES).alias("source"), "request_id").distinct(),
            weather_documents.select(F.lit(SOURCE_WEATHER).alias("source"), "request_id").distinct(),
            grid_done,
        ],
    )
    return requests.select(*columns).join(done, ["source", "request_id"], "left_anti").select(*columns)


def grid_request_archive(grid_pages: DataFrame) -> DataFrame:
    """Each grid request's records as one JSON array, in page then array order.

    Only pages that parse as JSON take part; of several copies of one page
    number the one with the smallest ``page_id`` is kept.  Each page's
    records are rendered to JSON text where the page is parsed, then one
    row per request concatenates its pages' fragments in page order; the
    request's array is the output itself, so it is the only thing gathered
    per request.
    """
    page = ["request_id", "dataset_id", "page", "page_id"]
    parsed = shred.evaluate_once(grid_pages, page, _v=shred.json_document(F.col("payload"))).filter(F.col("_v").isNotNull())
    records = F.coalesce(
        F.try_variant_get(F.col("_v"), "$.data", "array<variant>"),
        F.try_variant_get(F.col("_v"), "$", "array<variant>"),
        F.array().cast("array<variant>"),
    )
    fragments = shred.evaluate_once(parsed, page, _records=records).select(
        *page,
        F.size("_records").cast("bigint").alias("_count"),
        F.array_join(F.transform("_records", lambda r: F.to_json(r)), ",").alias("_json"),
    )
    kept = fragments.groupBy("request_id", "page").agg(
        F.min(F.struct("page_id", "dataset_id", "_count", "_json")).alias("_k")
    )
    per_request = kept.groupBy("request_id").agg(
        F.min("_k.dataset_id").alias("dataset_id"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("_k._count").cast("bigint").alias("record_count"),
        F.array_sort(
            F.collect_list(F.when(F.col("_k._count") > 0, F.struct(F.col("page"), F.col("_k._json").alias("json"))))
        ).alias("_parts"),
    )
    return per_request.select(
        "request_id",
        F.col("dataset_id").cast("int").alias("dataset_id"),
        "pages",
        "record_count",
        F.concat(F.lit("["), F.array_join(F.transform("_parts", lambda p: p.getField("json")), ","), F.lit("]")).alias(
            "records_json"
        ),
    )


def _first_rows(prices: DataFrame, grid: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """Earliest-arriving row per key of parsed archives, as loads into empty tables keep."""
    return {
        "prices": ingest.first_prices(shred.expand_price_blocks(prices)).select("time", "price"),
        "generation": ingest.first_generation(shred.grid_records(grid)),
        "weather": ingest.first_weather(shred.weather_observations(weather)).select(
            "station_id", "time", "parameter_name", "parameter_value"
        ),
    }


def _row_count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def rebuild_raw_from_bronze(
    spark: SparkSession,
    price_documents: DataFrame,
    grid_pages: DataFrame,
    weather_documents: DataFrame,
    target: str | None = None,
) -> DataFrame:
    """Reprocess the whole archive into fresh ``prices``, ``generation`` and ``weather`` tables.

    Each key takes its earliest-arriving value among usable payloads, as a
    load into empty tables would.  With ``target`` the three tables and the
    quarantine of unusable payloads are written (overwritten) under
    ``target`` and the counts are read from the written tables, so a rerun
    replaces the earlier rebuild with identical tables.  Without ``target``
    the counts come from the plans.
    """
    if target is None:
        rebuilt = _first_rows(
            shred.parse_price_documents(price_documents),
            shred.parse_grid_pages(grid_pages),
            shred.parse_weather_documents(weather_documents),
        )
        return reduce(DataFrame.unionByName, [_row_count(name, df) for name, df in rebuilt.items()])
    target = target.rstrip("/")
    # Each archive is parsed once and written to the shared folder, from which its table
    # and its share of the quarantine are made; parsing is the expensive step.
    parsed = {
        SOURCE_PRICES: (shred.parse_price_documents(price_documents), "doc_id"),
        SOURCE_GRID: (shred.parse_grid_pages(grid_pages), "page_id"),
        SOURCE_WEATHER: (shred.parse_weather_documents(weather_documents), "doc_id"),
    }
    parsed = {source: (written(df, f"parsed-{source}"), id_column) for source, (df, id_column) in parsed.items()}
    quarantine = reduce(
        DataFrame.unionByName,
        [
            df.filter(~F.col("usable")).select(
                F.lit(source).alias("source"), F.col(id_column).alias("payload_id"), "request_id", "fetched_at", "reason"
            )
            for source, (df, id_column) in parsed.items()
        ],
    )
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    rebuilt = _first_rows(parsed[SOURCE_PRICES][0], parsed[SOURCE_GRID][0], parsed[SOURCE_WEATHER][0])
    keys = {"prices": ingest.PRICE_KEYS, "generation": ingest.GENERATION_KEYS, "weather": ingest.WEATHER_KEYS}
    for name, df in rebuilt.items():
        df.sortWithinPartitions(*keys[name]).write.mode("overwrite").parquet(f"{target}/{name}")
    return reduce(
        DataFrame.unionByName, [_row_count(name, spark.read.parquet(f"{target}/{name}")) for name in rebuilt]
    )
