"""The wide CSV reader on small files written by the test (all values made up)."""

from __future__ import annotations

import datetime as dt
import os

from salespanel.plans.data import SalesData
from salespanel.sources.tables import Tables
from salespanel.sources.wide_csv import WideFile, read_wide_csv

T0 = dt.datetime(2024, 3, 1)


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def load(spark, files):
    manifest, lines = read_wide_csv(spark, files)
    tables = Tables(spark, overrides={"landed_files": manifest, "monthly_lines": lines,
                                      "weekly_lines": lines.limit(0)})
    return SalesData(spark, tables=tables)


def test_bom_quotes_and_blanks(spark, scratch_dir):
    path = write(scratch_dir, "a.csv", "\ufeff汽车品牌,车型,售价,202401,202402\n甲,\"x \"\"y\"\"\",10万,1,\n乙,B,,NA,3\n")
    data = load(spark, [WideFile(path, 1, "m", "monthly", T0, T0)])
    report = data.ingest_report.first()
    assert report.ok and report.n_lines == 2 and report.n_cells == 4
    facts = {(r.brand, r.model, r.period): r.sales for r in data.monthly_facts.collect()}
    assert facts[("甲", 'x "y"', dt.date(2024, 2, 1))] == 0.0
    assert facts[("乙", "B", dt.date(2024, 1, 1))] == 0.0 and facts[("乙", "B", dt.date(2024, 2, 1))] == 3.0


def test_bad_files_are_reported_not_loaded(spark, scratch_dir):
    good = write(scratch_dir, "good.csv", "汽车品牌,车型,售价,202401\n甲,A,p,5\n")
    repeated = write(scratch_dir, "rep.csv", "汽车品牌,车型,售价,202401,202401\n甲,A,p,1,2\n")
    no_price = write(scratch_dir, "noprice.csv", "汽车品牌,车型,202401\n甲,A,1\n")
    extra = write(scratch_dir, "extra.csv", "汽车品牌,车型,售价,202401\n甲,A,p,1,9\n")
    bad_cell = write(scratch_dir, "cell.csv", "汽车品牌,车型,售价,202401\n甲,A,p,abc\n")
    missing = os.path.join(scratch_dir, "missing.csv")
    files = [
        WideFile(good, 1, "s1", "monthly", T0, T0),
        WideFile(repeated, 2, "s2", "monthly", T0, T0),
        WideFile(no_price, 3, "s3", "monthly", T0, T0),
        WideFile(extra, 4, "s4", "monthly", T0, T0),
        WideFile(bad_cell, 5, "s5", "monthly", T0, T0),
        WideFile(missing, 6, "s6", "monthly", T0, T0),
    ]
    data = load(spark, files)
    errors = {r.file_id: r.error for r in data.ingest_report.collect()}
    assert errors == {1: None, 2: "bad_period_header", 3: "bad_id_header", 4: "ragged_line", 5: "bad_cell",
                      6: "no_lines"}
    facts = data.monthly_facts.collect()
    assert [(r.source, r.sales) for r in facts] == [("s1", 5.0)]


def test_repeated_header_kept_raw(spark, scratch_dir):
    path = write(scratch_dir, "w.csv", "汽车品牌,车型,售价,2024/1/1,2024/1/1\n甲,A,p,1,2\n")
    manifest, _ = read_wide_csv(spark, [WideFile(path, 1, "w", "weekly", T0, T0)])
    assert manifest.first().period_header == ["2024/1/1", "2024/1/1"]


def test_lines_of_any_length_are_ragged_unless_they_fit(spark, scratch_dir):
    """Made-up lines that are short, or have one blank or ten further cells."""
    folder = os.path.join(scratch_dir, "a b%20c")
    os.makedirs(folder)
    head = "汽车品牌,车型,售价,202401,202402\n"
    tails = {1: "1,2", 2: "1", 3: "1,2,", 4: "1,2,,,,,,,,,,9", 5: '1,"2"', 6: ","}
    files = [WideFile(write(folder, f"{n} %.csv", f'{head}甲,"A, ""x""",p,{tail}\n'), n, f"s{n}", "monthly", T0, T0)
             for n, tail in tails.items()]
    data = load(spark, files)
    errors = {r.file_id: r.error for r in data.ingest_report.collect()}
    assert errors == {1: None, 2: "ragged_line", 3: "ragged_line", 4: "ragged_line", 5: None, 6: None}
    sizes = {r.file_id: len(r.cells) for r in data.tables.monthly_lines.collect()}
    assert sizes == {1: 2, 2: 1, 3: 3, 4: 12, 5: 2, 6: 2}
