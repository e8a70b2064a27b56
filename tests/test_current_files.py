"""Which files a report reads, and switching a source from one file to the next."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salespanel.operators import validation
from salespanel.plans import monthly, tables
from salespanel.plans.data import SalesData
from salespanel.sources.tables import Tables
from tests.landing import write_landing

HEADER = "汽车品牌,车型,售价,202401,202402\n"


def landed(file_id: int, cells: str, day: int, source: str = "m_src") -> dict:
    """A made-up monthly file with one line."""
    return {"file_id": file_id, "source": source, "grain": "monthly", "csv": f"{HEADER}甲,A,p,{cells}\n",
            "collected_at": dt.datetime(2024, 3, day)}


def current_ids(data: SalesData) -> dict[str, int]:
    return {r.source: r.file_id for r in data.current_monthly.collect()}


def test_only_the_newest_file_is_read_while_it_is_valid(spark, scratch_dir):
    folder = write_landing(spark, scratch_dir, [landed(1, "1,1", 1), landed(2, "2,2", 2), landed(3, "3,3", 3)])
    lines = Tables(spark, folder).monthly_lines.selectExpr(
        "file_id", "brand", "model", "price", "if(file_id = 3, cells, array(raise_error('an older file was read'))) AS cells"
    )
    data = SalesData(spark, tables=Tables(spark, folder, {"monthly_lines": lines}))
    assert {r.sales for r in monthly.brand_yoy(spark, folder, data=data).collect()} == {3.0}


def test_a_source_goes_back_to_its_last_valid_file(spark, scratch_dir):
    bad_header = landed(5, "5,5", 5) | {"period_header": ["202401", "x"]}
    files = [landed(1, "1,1", 1), landed(2, "2,2", 2), landed(3, "junk,3", 3), landed(4, "4", 4), bad_header,
             landed(6, "6,6", 1, "other"), landed(7, "junk,7", 1, "broken")]
    folder = write_landing(spark, scratch_dir, files)
    assert current_ids(SalesData(spark, folder)) == {"m_src": 2, "other": 6}
    as_of = monthly.brand_totals_as_of(spark, folder, as_of=dt.datetime(2024, 3, 1, 12)).collect()
    assert {(r.source, r.file_id) for r in as_of} == {("m_src", 1), ("other", 6)}


def test_a_long_run_of_bad_files_takes_few_rounds(spark, scratch_dir, monkeypatch):
    files = [landed(n, "junk,1" if n > 2 else f"{n},{n}", n) for n in range(1, 16)]
    folder = write_landing(spark, scratch_dir, [*files, landed(30, "9,9", 1, "other")])
    rounds, check = [], validation.line_stats
    monkeypatch.setattr(validation, "line_stats", lambda lines: rounds.append(1) or check(lines))
    assert current_ids(SalesData(spark, folder)) == {"m_src": 2, "other": 30}
    assert len(rounds) == 4


def test_no_files(spark, scratch_dir):
    folder = write_landing(spark, scratch_dir, [])
    assert current_ids(SalesData(spark, folder)) == {}
    assert monthly.brand_selection_report(spark, folder).count() == 0


def test_stored_tables_are_the_same_after_another_run(spark, scratch_dir):
    folder = write_landing(spark, os.path.join(scratch_dir, "in"), [landed(1, "1,1", 1), landed(2, "2,junk", 2)])
    sizes = {tables.ingest_report: 2, tables.bad_cell_quarantine: 1, tables.monthly_facts: 2, tables.weekly_facts: 0,
             tables.fact_history: 2}
    for job, n_rows in sizes.items():
        path = os.path.join(scratch_dir, job.__name__)
        assert [job(spark, folder, path).count() for _ in range(2)] == [n_rows, n_rows], job.__name__


def test_chosen_brands(spark, scratch_dir):
    months = [*(f"2023{m:02d}" for m in range(1, 13)), "202401"]
    text = f"汽车品牌,车型,售价,{','.join(months)}\n"
    for brand, first, last in (("甲", 100, 150), ("乙", 100, 50), ("丙", 7, 70)):
        text += f"{brand},A,p,{first},{','.join(['1'] * 11)},{last}\n"
    folder = write_landing(spark, scratch_dir, [{"file_id": 1, "source": "m_src", "grain": "monthly", "csv": text}])

    def rows(job, brands):
        return [r for r in job(spark, folder, brands=brands).collect() if r.period == dt.date(2024, 1, 1)]

    assert [r.yoy_pct for r in rows(monthly.market_yoy, ["甲", "乙", "甲", "unknown"])] == [0.0]
    assert [r.yoy_pct for r in rows(monthly.brand_yoy, ["甲"])] == [50.0]
    assert {r.sales for r in rows(monthly.brand_monthly_table, ["甲", "丙"])} == {150.0, 70.0, 220.0}
    assert {r.market_yoy_pct for r in rows(monthly.brand_stack_with_yoy, ["乙"])} == {-50.0}
    report = {(r.brand, r.is_total, r.sales, r.yoy_pct) for r in rows(monthly.brand_selection_report, ["甲", "丙"])}
    assert report == {("甲", False, 150.0, None), ("丙", False, 70.0, None), ("Total", True, 220.0, 113 / 107 * 100)}
    for job in (monthly.brand_monthly_totals, monthly.market_yoy, monthly.brand_selection_report):
        assert rows(job, []) == [] and rows(job, ["unknown"]) == []
