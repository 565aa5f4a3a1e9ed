"""Take chosen rows out of a table whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import written


def choose_rows(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row of ``docs`` for each row of ``chosen``, with all columns unchanged.

    ``chosen`` names a row by ``id`` and ``text_key``, the ``xxhash64`` of its text,
    and says in ``copies`` how many rows share both.  Only where that is more than
    one are rows compared with each other.
    """
    chosen = written(chosen.select(F.col("id").alias("chosen_id"), F.col("text_key").alias("chosen_key"), "copies"), "chosen")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"))
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key"))
    single = rows.join(chosen.filter("copies = 1"), same, "left_semi")
    several = rows.join(chosen.filter("copies > 1"), same, "left_semi").dropDuplicates(["id", "key"])
    return single.unionByName(several).select("row.*")
