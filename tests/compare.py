"""Compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "prices", "generation", "weather", "stations", "fetch_requests",
    "price_documents", "grid_pages", "weather_documents",
)


def _normalise_spark(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in _normalise_spark(df).collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"({q} - DATE '1970-01-01')::BIGINT AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(r) for r in rows]


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=lambda r: tuple((x is None, str(_canon(x))) for x in r))
    e = sorted(expected, key=lambda r: tuple((x is None, str(_canon(x))) for x in r))
    if Counter(map(lambda r: tuple(_canon(x) for x in r), a)) == Counter(map(lambda r: tuple(_canon(x) for x in r), e)):
        return
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is y, (ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, (df.columns, names)
    assert_same_rows(spark_rows(df), expected)
