"""Keep one copy of every text, across batches, with a persistent index of digests.

The index is a table with one row per distinct text, bucketed and sorted by its
SHA-256.  The digests of a new batch are reduced to one row each and compared
with the index by a sort-merge anti-join, which reads the index in place: only
the new digests are shuffled.  Those not found are appended.

Texts are equal when they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.choice import choose_rows
from voltlake.session import new_folder, written
from voltlake.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; a null text counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


def create_index(spark: SparkSession, table: str, location: str, id_type: str = "bigint", buckets: int | None = None) -> None:
    """Create an empty digest index; ``buckets`` defaults to the session's shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def _judged(docs: DataFrame, index: str, id_column: str, text_column: str, batch: str | None) -> tuple[DataFrame, DataFrame]:
    """The digest of every row, and for each digest which row stays; new digests are added to the index.

    Rows that repeat an id and its text are counted first, so that no task gets all
    rows of a large group of copies.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    rows = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text_column).alias("text_key"),
            text_digest(F.col(text_column)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    distinct = rows.groupBy("digest", "id", "text_key").agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    last = F.max(F.struct("id", "row", "text_key", "copies")).alias("last")
    texts = distinct.groupBy("digest").agg(last, F.sum("copies").alias("group_size"))
    known = spark.table(index).hint("merge")
    earlier = known.filter(F.col("batch") != batch).select("digest", "keep_id", F.lit(True).alias("earlier"))
    judged = written(
        texts.join(earlier, "digest", "left").select(
            "digest",
            "last",
            "group_size",
            F.col("earlier").isNull().alias("new"),
            F.when(F.col("earlier"), F.col("keep_id")).otherwise(F.col("last.id")).alias("keep_id"),
        ),
        "judged-texts",
    )
    fresh = judged.filter("new").join(known.select("digest"), "digest", "left_anti")
    fresh.select("digest", "keep_id", F.lit(batch)).write.insertInto(index)
    return rows, judged


def deduplicate(
    docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None
) -> DataFrame:
    """Add a batch to the index and say for every row of it whether it stays.

    Returns the id, ``keep_id`` (id of the row that stays), ``group_size`` (equal
    texts in this batch), ``kept`` and ``digest``.  A text that an earlier batch
    brought keeps that batch's row.  Within a batch the largest id stays; a null
    id loses to any other.  If rows repeat an id and its text, exactly one of
    them is kept.  Other columns are ignored.

    Name the batch if its result may be lost after the index was written: repeated
    under its name, a batch keeps the same texts again.
    """
    rows, judged = _judged(docs, index, id_column, text_column, batch)
    return rows.join(judged, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", (F.col("new") & (F.col("row") == F.col("last.row"))).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of a batch that stay, with their columns unchanged; see ``deduplicate``."""
    _, judged = _judged(docs, index, id_column, text_column, batch)
    return choose_rows(docs, judged.filter("new").select("last.*"), id_column, text_column)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    docs = read_table(spark, folder, "documents")
    index = f"digests_{uuid.uuid4().hex}"
    create_index(spark, index, new_folder(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    return deduplicate(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
