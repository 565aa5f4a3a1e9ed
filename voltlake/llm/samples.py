"""Bounded training samples that do not depend on how a table is partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def bounded_sample(rows: DataFrame, key: Column, group: Column, size: int) -> DataFrame:
    """About ``size`` rows, as evenly from each group as its rows allow, chosen by a hash of ``key``.

    Groups must be few, such as classes.  Never returns more than twice ``size`` rows.
    """
    counts = {r["g"]: r["count"] for r in rows.groupBy(group.alias("g")).count().filter("g IS NOT NULL").collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for g, n in counts.items() for x in (g, min(_STEPS, _STEPS * size // (len(counts) * n)))))
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < share[group]).limit(2 * size)
