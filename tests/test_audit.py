"""The audit of stored tables and the arrival delays against plain per-key Python."""

from __future__ import annotations

import math

import pytest
from voltlake.plans import audit
from voltlake.sources import tables

DAY = 86_400_000_000


def test_empty_tables(spark, sf001):
    archive = [read(spark, sf001).limit(0) for read in (tables.price_documents, tables.grid_pages, tables.weather_documents)]
    raw = [read(spark, sf001).limit(0) for read in (tables.prices, tables.generation, tables.weather)]
    assert audit.arrival_delay(*archive).collect() == []
    assert audit.reconcile_raw_tables(*archive, *raw).collect() == []
    kept = audit.reconcile_raw_tables(*archive, tables.prices(spark, sf001), *raw[1:]).collect()
    assert kept and all(r.source == "entso_e" and r.stored == r.untraceable and r.not_loaded == 0 for r in kept)
