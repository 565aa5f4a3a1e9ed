"""Reading and creating the stored tables and payload archives.

A *table folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet``.  Reads name only the columns a job needs, so
the Parquet scan prunes the rest (payload bytes are by far the widest
column and are read only by the shredders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prices").select("time", "price")


def generation(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generation").select("dataset_id", "start_time", "end_time", "value")


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather").select("station_id", "time", "parameter_name", "parameter_value")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests")


def price_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_documents").select("doc_id", "request_id", "fetched_at", "payload")


def grid_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grid_pages").select(
        "page_id", "request_id", "dataset_id", "page", "fetched_at", "payload"
    )


def weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_documents").select(
        "doc_id", "request_id", "station_id", "fetched_at", "payload"
    )


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty Parquet table at ``path`` unless one exists; True when created."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored raw table written by the loaders, with its fixed schema."""
    schema, _ = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(path)


def stream_location(spark: SparkSession, folder: str, name: str) -> str:
    """A location the file stream source accepts for table ``name`` of a folder.

    The stream source lists folders or glob patterns, not single files; a
    table stored as one file is given as a pattern that matches only it.
    """
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
