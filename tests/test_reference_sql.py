"""Every exact report against its reference SQL on DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from salespanel.plans import reference_sql
from tests.compare import diff, duckdb_frame

MODULES = ["ingest", "facts", "monthly", "weekly", "weeks", "collection", "history", "estimates", "brands", "refresh", "models"]
STREAMING = {"silent_collector_alarms": "salespanel.streaming.alarms", "streaming_run_health": "salespanel.streaming.runs"}


def job(name: str):
    if name in STREAMING:
        return getattr(importlib.import_module(STREAMING[name]), name)
    for m in MODULES:
        mod = importlib.import_module(f"salespanel.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql.names())
def test_odd_tables(spark, odd, name):
    got = job(name)(spark, odd).toPandas()
    assert diff(got, duckdb_frame(odd, reference_sql.reference_sql(name))) is None
