"""Incremental merges and streams: end state, resume after a stop, any arrival order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from salespanel.plans import facts, monthly
from salespanel.sources.tables import Tables
from salespanel.streaming import landing, runs
from tests.compare import diff


def split_table(src: str, dst: str, chunks: int, reverse: bool) -> None:
    """Copy a Parquet table into several files, so a stream sees it arrive in pieces."""
    table = pq.read_table(src)
    os.makedirs(dst, exist_ok=True)
    step = max(1, -(-table.num_rows // chunks))
    pieces = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    if reverse:
        pieces = pieces[::-1]
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(dst, f"part-{i:03d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(dst, f"part-{i:03d}.parquet"), (mtime, mtime))


@pytest.fixture()
def arriving(odd, scratch_dir):
    """The odd tables as folders of pieces: manifest in 3 pieces, lines in 6, newest rows first."""
    base = os.path.join(scratch_dir, "landing")
    split_table(os.path.join(odd, "landed_files.parquet"), os.path.join(base, "landed_files.parquet"), 3, True)
    split_table(os.path.join(odd, "monthly_lines.parquet"), os.path.join(base, "monthly_lines.parquet"), 6, True)
    split_table(os.path.join(odd, "weekly_lines.parquet"), os.path.join(base, "weekly_lines.parquet"), 4, False)
    split_table(os.path.join(odd, "collector_runs.parquet"), os.path.join(base, "collector_runs.parquet"), 4, True)
    return base


def test_landing_stream_restarts_from_checkpoint(spark, odd, arriving, scratch_dir):
    state_path = os.path.join(scratch_dir, "state")
    partial = os.path.join(scratch_dir, "partial")
    # First run sees only part of the pieces; the rest "arrives" before the restart.
    for name in ["landed_files", "monthly_lines", "weekly_lines"]:
        os.makedirs(os.path.join(partial, f"{name}.parquet"))
        for f in sorted(os.listdir(os.path.join(arriving, f"{name}.parquet")))[:2]:
            os.link(os.path.join(arriving, f"{name}.parquet", f), os.path.join(partial, f"{name}.parquet", f))
    landing.run_landing_stream(spark, partial, ("monthly",), state_path=state_path, max_files_per_trigger=1)
    for name in ["landed_files", "monthly_lines"]:
        for f in sorted(os.listdir(os.path.join(arriving, f"{name}.parquet")))[2:]:
            os.link(os.path.join(arriving, f"{name}.parquet", f), os.path.join(partial, f"{name}.parquet", f))
    state = landing.run_landing_stream(spark, partial, ("monthly",), state_path=state_path, max_files_per_trigger=1)
    assert diff(state.facts("monthly").toPandas(), facts.monthly_facts(spark, odd).toPandas()) is None


def test_run_health_with_repeats(spark, odd, arriving, scratch_dir):
    out = runs.run_health(spark, arriving, state_path=os.path.join(scratch_dir, "h"), max_files_per_trigger=1)
    got = spark.read.parquet(out)
    expected = runs.run_health_stream(Tables(spark, odd).collector_runs)
    assert diff(got.toPandas(), expected.toPandas()) is None


def test_materialized_facts_equal_facts(spark, odd, scratch_dir):
    got = facts.materialize_facts(spark, odd, path=os.path.join(scratch_dir, "mf"))
    assert diff(got.toPandas(), facts.monthly_facts(spark, odd).toPandas()) is None


def test_refresh_model_sketches_within_bound(spark, odd, scratch_dir):
    from salespanel.plans.refresh import refresh_all_reports

    out = os.path.join(scratch_dir, "out")
    refresh_all_reports(spark, odd, out).collect()
    got = {r.brand: r.n_models for r in spark.read.parquet(f"{out}/approx_models_per_brand").collect()}
    t = Tables(spark, odd)
    lines = t.monthly_lines.unionByName(t.weekly_lines).where(F.col("brand").isNotNull())
    exact = {r.brand: r.n for r in lines.groupBy("brand").agg(F.count_distinct("model").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - n) <= max(1, 0.05 * n) for b, n in exact.items())


def test_refresh_replaces_a_pair_split_by_a_late_snapshot(spark, scratch_dir):
    import datetime as dt

    from salespanel.plans.refresh import refresh_all_reports
    from tests.landing import write_landing

    t0 = dt.datetime(2024, 3, 1)
    a = {"file_id": 1, "source": "m_src", "grain": "monthly", "collected_at": t0,
         "csv": "汽车品牌,车型,售价,202401\n甲,A,p,1\n"}
    b = {"file_id": 3, "source": "m_src", "grain": "monthly", "collected_at": t0 + dt.timedelta(days=1),
         "landed_at": t0 + dt.timedelta(days=9), "csv": "汽车品牌,车型,售价,202401\n甲,A,p,2\n"}
    c = {"file_id": 2, "source": "m_src", "grain": "monthly", "collected_at": t0 + dt.timedelta(days=2),
         "csv": "汽车品牌,车型,售价,202401\n甲,A,p,4\n"}
    first = write_landing(spark, os.path.join(scratch_dir, "first"), [a, c])
    second = write_landing(spark, os.path.join(scratch_dir, "second"), [a, b, c])
    out = os.path.join(scratch_dir, "out")
    refresh_all_reports(spark, first, out).collect()
    before = {(r.file_id, r.prev_file_id, r.sales) for r in spark.read.parquet(f"{out}/snapshot_revisions").collect()}
    assert before == {(2, 1, 4.0)}
    refresh_all_reports(spark, second, out).collect()
    after = {(r.file_id, r.prev_file_id, r.sales) for r in spark.read.parquet(f"{out}/snapshot_revisions").collect()}
    assert after == {(3, 1, 2.0), (2, 3, 4.0)}


def test_refresh_fails_with_the_latest_run(spark, scratch_dir, monkeypatch):
    """The latest run of the only enabled source exits 1 and lands nothing; its older file is valid."""
    import datetime as dt

    from salespanel import refresh
    from tests.landing import write_landing

    t0 = dt.datetime(2024, 3, 1)
    file = {"file_id": 1, "source": "m_src", "grain": "monthly", "run_id": 1, "csv": "汽车品牌,车型,售价,202401\n甲,A,p,1\n"}
    sources = [("m_src", "monthly", "m.example", "m.py", True), ("w_src", "weekly", "w.example", "w.py", False)]
    ok = (1, 1, "m_src", "m.py", t0, t0 + dt.timedelta(hours=1), 0, None)
    failed = (2, 2, "m_src", "m.py", t0 + dt.timedelta(days=1), None, 1, "ValueError: x")
    monkeypatch.setattr(spark, "stop", lambda: None)
    for name, log, status in (("good", [ok], 0), ("bad", [ok, failed, failed], 1)):
        tables = write_landing(spark, os.path.join(scratch_dir, name), [file], sources=sources, runs=log)
        out = os.path.join(scratch_dir, f"{name}-out")
        assert refresh.main(["refresh", tables, out]) == status
        verdict = spark.read.parquet(f"{out}/refresh_verdict").collect()
        assert [tuple(r) for r in verdict] == [("m_src", len(log[:2]), status, 1, True, not status, not status)]
        assert spark.read.parquet(f"{out}/snapshot_revisions").count() == 0
