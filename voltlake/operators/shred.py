"""Shred archived payloads into typed rows, deciding per payload whether it is usable.

Three archives hold raw provider responses as bytes:

* price documents: day-ahead publication XML with ``TimeSeries/Period``
  blocks of sparse ``Point``s,
* grid pages: JSON, either ``{"data": [records], "pagination": {...}}`` or
  a bare array of records,
* weather documents: WFS ``FeatureCollection`` XML of ``member`` elements.

Payloads are parsed JVM-side into typed columns, XML with ``from_xml``.  A grid
page is read with ``from_json`` for its records and ``try_parse_json`` for what
the typed columns cannot tell: whether it is one well-formed value, and whether a
value is null, missing or text.  Validation and flattening then work on these
columns with higher-order functions and generators.  Nothing here
shuffles: each payload row expands independently, so the work scales with
the number of payloads and stays inside whole-stage code generation.

A payload that fails a check is *unusable*: it yields no rows and is
reported with the first failing reason, so one bad response is quarantined
instead of failing a whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.timecols import parse_instant
from voltlake.vocabulary import MAX_PARAMETER_NAME_LENGTH, PRICE_NAMESPACE, PRICE_RESOLUTIONS

# Parse options: keep going on malformed input so that it can be reported.
_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreNamespace": "true", "columnNameOfCorruptRecord": "_corrupt_record"}

# Leaves are read as strings: an empty element ('') must stay distinct from a
# missing one (NULL), and numbers are validated before they are cast.
PRICE_ROOT = "Publication_MarketDocument"
PRICE_FIELDS = (
    "TimeSeries: ARRAY<STRUCT<Period: ARRAY<STRUCT<"
    "timeInterval: STRUCT<start: STRING, `end`: STRING>, "
    "resolution: STRING, "
    "Point: ARRAY<STRUCT<position: STRING, `price.amount`: STRING>>>>>>"
)
WEATHER_ROOT = "FeatureCollection"
WEATHER_FIELDS = (
    "member: ARRAY<STRUCT<BsWfsElement: STRUCT<"
    "Time: STRING, ParameterName: STRING, ParameterValue: STRING>>>"
)

_GRID_FIELDS = "data ARRAY<STRUCT<startTime: STRING, endTime: STRING, value: DOUBLE>>"
# As variants, null, a missing value and text remain distinct.
_GRID_VALUES = "array<struct<value: variant>>"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_OR_NULL_TYPES = r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Comments, CDATA sections, processing instructions and the document type may hold text that looks like tags.
_XML_MARKUP = r"<!--(?s:.*?)-->|<!\[CDATA\[(?s:.*?)\]\]>|<\?(?s:.*?)\?>|<!DOCTYPE[^>]*>"
_XML_DECLARATION = r"^\s*<\?xml\s[^>]*\?>"
_ROOT_TAG = r"<([A-Za-z_][^\s/>]*)[^>]*>"


def is_integer_text(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(_INTEGER_TEXT), F.lit(False))


def is_number_text(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(_NUMBER_TEXT), F.lit(False))


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Add expensive columns that are evaluated exactly once per row.

    The optimizer may copy a column's expression into every filter that it
    pushes below the projection; for a document parse that would mean one
    parse per predicate.  Producing the columns from a one-element outer
    generator stops that: predicates on them stay above the generator.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline_outer(packed))


def explode_indexed(df: DataFrame, keep: list[str], array: Column | str, index: str, value: str) -> DataFrame:
    """One row per array element with its 0-based index; empty arrays give no rows.

    An outer generator plus a filter on its output is used instead of
    ``posexplode`` so that no size predicate is inferred and pushed below the
    (expensive) expression that built the array.
    """
    exploded = df.select(*keep, F.posexplode_outer(array).alias(index, value))
    return exploded.filter(F.col(index).isNotNull())


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """NULL when no check fails, else the reason of the first failing check."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _parse_xml(text: Column, root: str, fields: str) -> Column:
    """Parse a document as the only child of a made-up element.

    The parser stops at the end of the element it reads and ignores the rest.
    An ``end`` after the document therefore shows that the parser got through it.
    """
    whole = F.concat(F.lit("<document>"), F.regexp_replace(text, _XML_DECLARATION, ""), F.lit("<end>1</end></document>"))
    return F.from_xml(whole, f"{root} ARRAY<STRUCT<{fields}>>, `end` ARRAY<STRING>, _corrupt_record STRING", _XML_OPTIONS)


def _well_formed_xml(bare: Column, parsed: Column, root: str) -> Column:
    """Whether a text is one well-formed document; ``bare`` is the text without ``_XML_MARKUP``."""
    name = F.regexp_extract(bare, _ROOT_TAG, 1)
    parts = F.split(bare, F.concat(F.lit(r"</\Q"), name, F.lit(r"\E\s*>")))
    closed = (F.size(parts) > 1) & F.element_at(parts, -1).rlike(r"^\s*$")
    alone = bare.rlike(r"^\s*<") & (closed | bare.rlike(r"^\s*<[^>]*/>\s*$"))
    read = parsed.getField("_corrupt_record").isNull() & (F.size(parsed.getField("end")) == 1)
    one_root = F.coalesce(F.size(parsed.getField(root)) <= 1, F.lit(True))
    return F.coalesce((name != "") & read & one_root & alone, F.lit(False))


def _json_pair(payload: Column) -> Column:
    """The payload and the text ``end`` as the two elements of a variant.

    The parser ignores what follows a value.  If the second element is not the one
    put there, the payload is not one JSON value alone; see :func:`_one_value`.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload.cast("string"), F.lit(',"end"]')))


def _one_value(pair: Column) -> Column:
    return (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()


def json_document(payload: Column) -> Column:
    """The payload as a variant, or NULL unless it is one JSON value and nothing else."""
    # As an element of an array the pair is parsed once, however often it is looked at.
    return F.get(
        F.transform(F.array(_json_pair(payload)), lambda pair: F.when(_one_value(pair), F.try_variant_get(pair, "$[0]", "variant"))), F.lit(0)
    )


def _root_in_namespace(text: Column, namespace: str) -> Column:
    """Whether the root element belongs to a namespace, by default or through its prefix."""
    prefix = F.regexp_extract(text, r"<(?:([A-Za-z_][^\s/>:]*):)?[A-Za-z_][^\s/>]*[^>]*>", 1)
    declares = F.when(prefix == "", F.lit("xmlns")).otherwise(F.concat(F.lit("xmlns:"), prefix))
    pattern = F.concat(F.lit(r"\s"), declares, F.lit(rf"\s*=\s*[\"']\Q{namespace}\E[\"']"))
    return F.coalesce(F.rlike(F.regexp_extract(text, _ROOT_TAG, 0), pattern), F.lit(False))


# ---------------------------------------------------------------- prices


def parse_price_documents(documents: DataFrame) -> DataFrame:
    """Parse price documents and judge them usable or not.

    Input columns: ``doc_id``, ``request_id``, ``fetched_at``, ``payload``.
    Adds ``periods`` (array in document order across all TimeSeries, each
    with typed bounds, slot length and points as written), ``usable``,
    ``reason`` and ``in_namespace``.  A well-formed document in another
    namespace is usable and simply has no periods.
    """
    text = F.col("payload").cast("string")
    parsed = evaluate_once(
        documents,
        ["doc_id", "request_id", "fetched_at"],
        _x=_parse_xml(text, PRICE_ROOT, PRICE_FIELDS),
        _bare=F.regexp_replace(text, _XML_MARKUP, ""),
    )
    well_formed = _well_formed_xml(F.col("_bare"), F.col("_x"), PRICE_ROOT)
    in_namespace = _root_in_namespace(F.col("_bare"), PRICE_NAMESPACE)
    x = F.get(F.col("_x").getField(PRICE_ROOT), F.lit(0))
    raw_periods = F.flatten(
        F.transform(F.coalesce(x.getField("TimeSeries"), F.array()), lambda ts: F.coalesce(ts.getField("Period"), F.array()))
    )
    periods = F.when(in_namespace, raw_periods).otherwise(F.array())

    def step_minutes(resolution: Column) -> Column:
        r = F.trim(resolution)
        expr = None
        for name, minutes in PRICE_RESOLUTIONS.items():
            expr = F.when(r == F.lit(name), F.lit(minutes)) if expr is None else expr.when(r == F.lit(name), F.lit(minutes))
        return expr

    typed = F.transform(
        periods,
        lambda p: F.struct(
            parse_instant(p.getField("timeInterval").getField("start")).alias("start"),
            parse_instant(p.getField("timeInterval").getField("end")).alias("end"),
            step_minutes(p.getField("resolution")).alias("step_minutes"),
            F.transform(
                F.coalesce(p.getField("Point"), F.array()),
                lambda pt: F.struct(
                    pt.getField("position").alias("position_text"),
                    pt.getField("price.amount").alias("price_text"),
                ),
            ).alias("points"),
        ),
    )
    staged = parsed.select(
        "doc_id", "request_id", "fetched_at", well_formed.alias("well_formed"), in_namespace.alias("in_namespace"), typed.alias("_periods")
    )
    p = F.col("_periods")
    bad_resolution = F.exists(p, lambda q: q.getField("step_minutes").isNull())
    bad_point = F.exists(
        p,
        lambda q: F.exists(
            q.getField("points"),
            lambda pt: ~is_integer_text(pt.getField("position_text"))
            | F.trim(pt.getField("position_text")).try_cast("int").isNull()
            | ~is_number_text(pt.getField("price_text")),
        ),
    )
    bad_period = F.exists(p, lambda q: q.getField("start").isNull() | q.getField("end").isNull())
    reason = _first_reason(
        (~F.col("well_formed"), "not_parseable"),
        (bad_resolution, "unsupported_resolution"),
        (bad_point, "bad_point"),
        (bad_period, "bad_period"),
    )
    judged = staged.select("doc_id", "request_id", "fetched_at", "in_namespace", reason.alias("reason"), "_periods")
    usable_periods = F.when(F.col("reason").isNull(), F.col("_periods")).otherwise(F.array())
    return judged.select(
        "doc_id",
        "request_id",
        "fetched_at",
        "in_namespace",
        F.col("reason").isNull().alias("usable"),
        "reason",
        F.transform(
            usable_periods,
            lambda q: F.struct(
                q.getField("start").alias("start"),
                q.getField("end").alias("end"),
                q.getField("step_minutes").alias("step_minutes"),
                F.transform(
                    q.getField("points"),
                    lambda pt: F.struct(
                        F.trim(pt.getField("position_text")).try_cast("int").alias("position"),
                        F.trim(pt.getField("price_text")).cast("double").alias("price"),
                    ),
                ).alias("points"),
            ),
        ).alias("periods"),
    )


def price_points(parsed: DataFrame) -> DataFrame:
    """One row per listed Point of usable documents, as written (before expansion)."""
    periods = explode_indexed(parsed, ["doc_id", "request_id", "fetched_at"], "periods", "_pi", "_p")
    points = explode_indexed(
        periods.select(
        "doc_id",
        "request_id",
        "fetched_at",
        (F.col("_pi") + 1).cast("int").alias("period_index"),
        F.col("_p.start").alias("period_start"),
        F.col("_p.end").alias("period_end"),
        F.col("_p.step_minutes").alias("resolution_minutes"),
            F.col("_p.points").alias("_points"),
        ),
        ["doc_id", "request_id", "fetched_at", "period_index", "period_start", "period_end", "resolution_minutes"],
        "_points",
        "_qi",
        "_q",
    )
    return points.select(
        "doc_id",
        "request_id",
        "fetched_at",
        "period_index",
        (F.col("_qi") + 1).cast("int").alias("point_index"),
        "period_start",
        "period_end",
        "resolution_minutes",
        F.col("_q.position").alias("position"),
        F.col("_q.price").alias("price"),
    )


def slot_count(start: Column, end: Column, step_minutes: Column) -> Column:
    """Slots in a period: its length over the step, rounded half to even."""
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.bround(seconds / (step_minutes * F.lit(60)), 0).cast("int")


def period_blocks(period: Column) -> Column:
    """The blocks of one parsed period: ``(first, last, price)`` slot ranges.

    Points are sorted by position, then price.  Each covers the slots from
    its position up to the next sorted position (the last one up to the slot
    count), so a repeated position keeps its highest price and slots before
    the first point are not covered.  Positions are not clamped: a range may
    be empty, or reach past the period end.
    """
    n = slot_count(period.getField("start"), period.getField("end"), period.getField("step_minutes"))
    ordered = F.array_sort(period.getField("points"))
    return F.transform(
        ordered,
        lambda pt, i: F.struct(
            pt.getField("position").alias("first"),
            (F.coalesce(F.get(ordered, i + 1).getField("position"), n + 1) - 1).alias("last"),
            pt.getField("price").alias("price"),
        ),
    )


def document_slot_count(periods: Column) -> Column:
    """Number of slots a parsed document expands to, computed without expanding it."""
    per_period = F.transform(
        periods,
        lambda p: F.aggregate(
            period_blocks(p),
            F.lit(0).cast("bigint"),
            lambda acc, b: acc + F.greatest(b.getField("last") - b.getField("first") + 1, F.lit(0)),
        ),
    )
    return F.aggregate(per_period, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def expand_price_blocks(parsed: DataFrame) -> DataFrame:
    """Forward-fill the sparse points of each usable period onto its slot grid.

    Slot ``s`` of a period starts at ``start + (s - 1) * step``; see
    :func:`period_blocks` for which point covers which slots.  Nothing carries
    between periods.

    Output: ``doc_id``, ``request_id``, ``fetched_at``, ``period_index``,
    ``slot``, ``time``, ``price``.  Pure generators, no shuffle.
    """
    periods = explode_indexed(parsed, ["doc_id", "request_id", "fetched_at"], "periods", "_pi", "_p")
    blocks = explode_indexed(
        periods.select(
            "doc_id",
            "request_id",
            "fetched_at",
            (F.col("_pi") + 1).cast("int").alias("period_index"),
            F.col("_p.start").alias("_start"),
            F.col("_p.step_minutes").alias("_step"),
            period_blocks(F.col("_p")).alias("_blocks"),
        ),
        ["doc_id", "request_id", "fetched_at", "period_index", "_start", "_step"],
        "_blocks",
        "_bi",
        "_b",
    )
    nonempty = blocks.filter(F.col("_b.last") >= F.col("_b.first"))
    slots = nonempty.select(
        "doc_id",
        "request_id",
        "fetched_at",
        "period_index",
        "_start",
        "_step",
        F.col("_b.price").alias("price"),
        F.explode(F.sequence(F.col("_b.first"), F.col("_b.last"))).alias("slot"),
    )
    return slots.select(
        "doc_id",
        "request_id",
        "fetched_at",
        "period_index",
        "slot",
        F.timestamp_add("MINUTE", (F.col("slot") - 1) * F.col("_step"), F.col("_start")).alias("time"),
        "price",
    )


# ---------------------------------------------------------------- grid


def parse_grid_pages(pages: DataFrame) -> DataFrame:
    """Parse grid pages and judge them usable or not.

    Input columns: ``page_id``, ``request_id``, ``dataset_id``, ``page``,
    ``fetched_at``, ``payload``.  Adds ``records`` (typed, in array order),
    ``record_count``, ``last_page`` (from object-form pages), ``usable`` and
    ``reason``.  A record must carry ``startTime`` and ``endTime`` as
    ISO-8601 instants and a ``value`` key holding a number or null; extra
    keys are ignored and the record's own dataset id is never used.
    """
    keep = ["page_id", "request_id", "dataset_id", "page", "fetched_at"]
    text = F.col("payload").cast("string")
    as_object = F.when(text.rlike(r"^\s*\["), F.concat(F.lit('{"data":'), text, F.lit("}"))).otherwise(text)
    parsed = evaluate_once(pages, keep, _pair=_json_pair(F.col("payload")), _data=F.from_json(as_object, _GRID_FIELDS).getField("data"))
    pair = F.col("_pair")

    def typed(r: Column) -> Column:
        return F.struct(
            parse_instant(r.getField("startTime")).alias("start_time"),
            parse_instant(r.getField("endTime")).alias("end_time"),
            (r.getField("value") + F.lit(0.0)).alias("value"),  # -0.0 becomes 0.0
        )

    # Text such as "NaN" is read as a double too, so only finite values are known to be numbers.
    finite = F.forall("_data", lambda r: F.coalesce(F.abs(r.getField("value")) < F.lit(float("inf")), F.lit(False)))
    values = F.coalesce(F.try_variant_get(pair, "$[0].data", _GRID_VALUES), F.try_variant_get(pair, "$[0]", _GRID_VALUES))
    number_or_null = F.forall(
        values, lambda r: F.coalesce(F.schema_of_variant(r.getField("value")).rlike(_NUMBER_OR_NULL_TYPES), F.lit(False))
    )
    staged = evaluate_once(
        parsed,
        keep,
        _parsed=F.coalesce(_one_value(pair), F.lit(False)),
        last_page=F.when(_one_value(pair), F.try_variant_get(pair, "$[0].pagination.lastPage", "int")),
        _records=F.transform("_data", typed),
        _values_ok=F.when(finite, F.lit(True)).otherwise(F.coalesce(number_or_null, F.lit(False))),
    )
    recs = F.col("_records")
    untimed = F.exists(recs, lambda r: r.getField("start_time").isNull() | r.getField("end_time").isNull())
    bad_record = recs.isNull() | untimed | ~F.col("_values_ok")
    reason = _first_reason((~F.col("_parsed"), "not_parseable"), (bad_record, "bad_record"))
    judged = staged.select("page_id", "request_id", "dataset_id", "page", "fetched_at", "last_page", reason.alias("reason"), "_records")
    return judged.select(
        "page_id",
        "request_id",
        "dataset_id",
        "page",
        "fetched_at",
        "last_page",
        F.col("reason").isNull().alias("usable"),
        "reason",
        F.when(F.col("reason").isNull(), F.size("_records")).otherwise(F.lit(0)).cast("bigint").alias("record_count"),
        F.when(F.col("reason").isNull(), F.col("_records")).otherwise(F.array()).alias("records"),
    )


def grid_records(parsed: DataFrame) -> DataFrame:
    """One row per record of usable pages, with its 0-based array position."""
    exploded = explode_indexed(
        parsed, ["page_id", "request_id", "dataset_id", "page", "fetched_at"], "records", "ordinal", "_r"
    )
    return exploded.select(
        "page_id",
        "request_id",
        F.col("dataset_id").cast("int").alias("dataset_id"),
        "page",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("_r.start_time").alias("start_time"),
        F.col("_r.end_time").alias("end_time"),
        F.col("_r.value").alias("value"),
        "fetched_at",
    )


# ---------------------------------------------------------------- weather


def parse_weather_documents(documents: DataFrame) -> DataFrame:
    """Parse weather documents and judge them usable or not.

    Input columns: ``doc_id``, ``request_id``, ``station_id``,
    ``fetched_at``, ``payload``.  Adds ``members`` (every member in document
    order with ``kept`` telling whether it has time, name and value),
    ``kept_members``, ``usable`` and ``reason``.  The station comes from the
    document row, never from the payload.
    """
    text = F.col("payload").cast("string")
    parsed = evaluate_once(
        documents,
        ["doc_id", "request_id", "station_id", "fetched_at"],
        _x=_parse_xml(text, WEATHER_ROOT, WEATHER_FIELDS),
        _bare=F.regexp_replace(text, _XML_MARKUP, ""),
    )
    raw_members = F.get(F.col("_x").getField(WEATHER_ROOT), F.lit(0)).getField("member")
    well_formed = _well_formed_xml(F.col("_bare"), F.col("_x"), WEATHER_ROOT)

    def typed(m: Column) -> Column:
        e = m.getField("BsWfsElement")
        time_text, name_text, value_text = e.getField("Time"), e.getField("ParameterName"), e.getField("ParameterValue")
        value = F.trim(value_text)
        return F.struct(
            (time_text.isNotNull() & name_text.isNotNull() & value_text.isNotNull()).alias("kept"),
            parse_instant(time_text).alias("time"),
            F.trim(name_text).alias("parameter_name"),
            ((value == F.lit("NaN")) | is_number_text(value)).alias("value_ok"),
            F.when(value == F.lit("NaN"), F.lit(None)).otherwise(value.try_cast("double")).alias("parameter_value"),
        )

    staged = evaluate_once(
        parsed,
        ["doc_id", "request_id", "station_id", "fetched_at"],
        _well_formed=well_formed,
        _members=F.transform(F.coalesce(raw_members, F.array()), typed),
    )
    kept = F.filter(F.col("_members"), lambda m: m.getField("kept"))
    reason = _first_reason(
        (~F.col("_well_formed"), "not_parseable"),
        (F.exists(kept, lambda m: ~m.getField("value_ok")), "bad_value"),
        (F.exists(kept, lambda m: m.getField("time").isNull()), "bad_time"),
        (F.exists(kept, lambda m: F.length(m.getField("parameter_name")) > F.lit(MAX_PARAMETER_NAME_LENGTH)), "long_name"),
    )
    # Names over the length limit are reported separately so that a load can
    # be checked against the table's constraint before it is written.
    reason_without_length = _first_reason(
        (~F.col("_well_formed"), "not_parseable"),
        (F.exists(kept, lambda m: ~m.getField("value_ok")), "bad_value"),
        (F.exists(kept, lambda m: m.getField("time").isNull()), "bad_time"),
    )
    judged = staged.select(
        "doc_id",
        "request_id",
        "station_id",
        "fetched_at",
        reason.alias("reason"),
        reason_without_length.alias("reason_without_length"),
        "_members",
    )
    return judged.select(
        "doc_id",
        "request_id",
        "station_id",
        "fetched_at",
        F.col("reason").isNull().alias("usable"),
        "reason",
        "reason_without_length",
        F.when(F.col("reason").isNull(), F.size(F.filter("_members", lambda m: m.getField("kept"))))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("kept_members"),
        F.col("_members").alias("members"),
    )


def weather_observations(parsed: DataFrame, ignore_name_length: bool = False) -> DataFrame:
    """One row per kept member of usable documents, with its 1-based member index.

    With ``ignore_name_length`` documents whose only fault is an over-long
    parameter name count as usable, so constraint checks can see those rows.
    """
    reason = "reason_without_length" if ignore_name_length else "reason"
    members = F.when(F.col(reason).isNull(), F.col("members")).otherwise(F.array())
    exploded = explode_indexed(parsed, ["doc_id", "request_id", "station_id", "fetched_at"], members, "_mi", "_m")
    return exploded.filter(F.col("_m.kept")).select(
        "doc_id",
        (F.col("_mi") + 1).cast("int").alias("member_index"),
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("_m.time").alias("time"),
        F.col("_m.parameter_name").alias("parameter_name"),
        F.col("_m.parameter_value").alias("parameter_value"),
        "request_id",
        "fetched_at",
    )


def spread_payloads(payloads: DataFrame, id_column: str) -> DataFrame:
    """Spread payload rows over the cluster before parsing, when the scan alone would not.

    Parsing is the expensive step and runs per input partition.  An archive
    stored as a few large row groups scans as a few partitions; those are
    redistributed by the payload id hash (deterministic, so a retried task
    sees the same rows).  An archive that already scans as many partitions
    is left as it is, so large archives are never shuffled for this.
    """
    target = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < target:
        return payloads.repartition(target, id_column)
    return payloads
