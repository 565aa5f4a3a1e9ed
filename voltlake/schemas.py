"""Spark schemas of the stored tables, the payload archives and the outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "BINARY": BinaryType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def flat_schema(columns: str) -> StructType:
    """Build a flat schema from ``"name TYPE, name TYPE"`` without a running session."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)

PRICES = flat_schema("time TIMESTAMP, price DOUBLE")
GENERATION = flat_schema(
    "dataset_id INT, start_time TIMESTAMP, end_time TIMESTAMP, value DOUBLE"
)
WEATHER = flat_schema(
    "station_id BIGINT, time TIMESTAMP, parameter_name STRING, parameter_value DOUBLE"
)
STATIONS = flat_schema(
    "station_id BIGINT, station_name STRING, latitude DOUBLE, longitude DOUBLE, "
    "wind_capacity_mw DOUBLE"
)

FETCH_REQUESTS = flat_schema(
    "request_id BIGINT, source STRING, entity_id BIGINT, start_time TIMESTAMP, "
    "end_time TIMESTAMP, requested_at TIMESTAMP"
)
PRICE_DOCUMENTS = flat_schema(
    "doc_id BIGINT, request_id BIGINT, fetched_at TIMESTAMP, payload BINARY"
)
GRID_PAGES = flat_schema(
    "page_id BIGINT, request_id BIGINT, dataset_id INT, page INT, fetched_at TIMESTAMP, "
    "payload BINARY"
)
WEATHER_DOCUMENTS = flat_schema(
    "doc_id BIGINT, request_id BIGINT, station_id BIGINT, fetched_at TIMESTAMP, payload BINARY"
)

# Stored table name -> (schema, key columns).
RAW_TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "prices": (PRICES, ("time",)),
    "generation": (GENERATION, ("dataset_id", "start_time")),
    "weather": (WEATHER, ("station_id", "time", "parameter_name")),
}
