"""Declarative data tests on the silver models, counted in as few passes as possible.

Three kinds of test, each reporting a failure count:

* ``not_null``: rows whose value is NULL,
* ``unique``: distinct non-NULL values that occur more than once,
* ``accepted_values``: distinct non-NULL values outside an allowed list.

All ``not_null`` and ``accepted_values`` tests of one model share a single
aggregation; each ``unique`` test is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str
    accepted: tuple[str, ...] = ()


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null")


def unique(model: str, column: str) -> Check:
    return Check(model, column, "unique")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return Check(model, column, "accepted_values", tuple(values))


def _counts(model_df: DataFrame, checks: list[Check]) -> list[DataFrame]:
    parts = []
    simple = [c for c in checks if c.test != "unique"]
    if simple:
        exprs = []
        for i, c in enumerate(simple):
            col = F.col(c.column)
            if c.test == "not_null":
                exprs.append(F.count_if(col.isNull()).alias(f"f{i}"))
            else:
                outside = F.when(col.isNotNull() & ~col.isin(list(c.accepted)), col)
                exprs.append(F.count_distinct(outside).alias(f"f{i}"))
        totals = model_df.agg(*exprs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.test).alias("test"),
                    F.col(f"f{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(simple)
            ]
        )
        parts.append(totals.select(F.inline(rows)))
    for c in checks:
        if c.test == "unique":
            repeated = (
                model_df.filter(F.col(c.column).isNotNull())
                .groupBy(c.column)
                .count()
                .filter(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("failures"))
            )
            parts.append(
                repeated.select(
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.test).alias("test"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
    return parts


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``model, column_name, test, failures, passed``."""
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        parts += _counts(models[model], [c for c in checks if c.model == model])
    combined = reduce(DataFrame.unionByName, parts)
    return combined.withColumn("passed", F.col("failures") == 0)
