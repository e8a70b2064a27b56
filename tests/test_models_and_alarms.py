"""Matched models, level breaks, collector alarms and workbooks on made-up input."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from salespanel.operators import matching
from salespanel.plans import models
from salespanel.plans.data import SalesData
from salespanel.sources.tables import COLLECTOR_RUNS_SCHEMA, SOURCES_SCHEMA, Tables
from salespanel.sources.wide_csv import WideFile
from salespanel.sources.workbooks import read_workbooks
from salespanel.streaming import alarms


def plain_matches(rows: list[tuple]) -> set[tuple]:
    """Candidates taken one after the other, as the rule is worded."""
    used, found = set(), set()
    for a, b, brand, m, o, s in sorted(rows, key=lambda r: (-r[5], r[3] != r[4], r[3], r[4])):
        if not {(a, b, brand, 0, m), (a, b, brand, 1, o)} & used:
            used |= {(a, b, brand, 0, m), (a, b, brand, 1, o)}
            found.add((a, b, brand, m, o, round(s, 9)))
    return found


def test_names_are_matched(spark):
    cars = [("a", "x", m) for m in ("Model 3", "Model Y", "ＱＱ冰淇淋", "Seal-06 GT", "Longname", "---", "Twin", "TWIN")]
    cars += [("b", "x", m) for m in ("MODEL3", "Model 4", "qq冰淇淋", "Seal 05 GT", "Longnames", "---", "twin")] + [("b", "y", "Model Y")]
    found = matching.best_matches(matching.similar_names(spark.createDataFrame(cars, "source string, brand_key string, model string")))
    assert {(r.model, r.other_model, round(r.similarity, 4)) for r in found.collect()} == {
        ("Model 3", "MODEL3", 1.0), ("ＱＱ冰淇淋", "qq冰淇淋", 1.0), ("Longname", "Longnames", 0.8889), ("TWIN", "twin", 1.0)}


def test_no_similar_pair_is_missed(spark):
    draw = np.random.default_rng(4)
    names = ["".join(draw.choice(list("abcd"), draw.integers(3, 16))) for _ in range(60)]
    near = []
    for n in names:
        at = draw.integers(0, len(n))
        near.append(draw.choice([n[:at] + n[at + 1 :], n[:at] + "e" + n[at:], n[:at] + "f" + n[at + 1 :], n[at:] + n[:at]]))
    cars = [("a", "k", str(n)) for n in {*names}] + [("b", "k", str(n)) for n in {*near}]
    frame = spark.createDataFrame(cars, "source string, brand_key string, model string")
    candidates = [tuple(r) for r in matching.similar_names(frame).collect()]
    every = frame.where("source = 'a'").crossJoin(frame.where("source = 'b'").select(F.col("model").alias("o")))
    share = 1 - F.levenshtein("model", "o") / F.greatest(F.length("model"), F.length("o"))
    assert {(r[3], r[4]) for r in candidates} == {(r.model, r.o) for r in every.where(share >= 0.8).collect()}
    frame = spark.createDataFrame(candidates, "source string, other_source string, brand_key string, model string, other_model string, similarity double")
    assert {(*r[:5], round(r[5], 9)) for r in matching.best_matches(frame).collect()} == plain_matches(candidates)


def test_matches_follow_the_rule_on_odd_tables(spark, odd):
    found = models.match_models_across_sources(spark, odd).toPandas()
    assert len(found) and (found.source < found.other_source).all() and (found.similarity >= 0.8).all()
    for side in ("model", "other_model"):
        assert not found.duplicated(["source", "other_source", "brand_key", side]).any()


def test_alarms_follow_late_records(spark, scratch_dir):
    def runs(*rows):
        records = [(n, n, source, "s", dt.datetime(2024, *day), None, code, None) for n, (source, day, code) in enumerate(rows)]
        spark.createDataFrame(records, COLLECTOR_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/collector_runs.parquet")
        found = alarms.watch_collectors(spark, scratch_dir, 10, f"{scratch_dir}/state")
        return {(r.source, r.silent_since.timetuple()[1:3], r.alarm_at.timetuple()[1:3], r.resumed_at and r.resumed_at.timetuple()[1:3])
                for r in found.collect()}

    names = [("a", True), ("b", True), ("off", False), ("never", True)]
    spark.createDataFrame([(s, "monthly", "h", "s", on) for s, on in names], SOURCES_SCHEMA).write.parquet(f"{scratch_dir}/sources.parquet")
    assert runs(("a", (1, 1), 0), ("b", (1, 2), 0), ("b", (1, 11), 1)) == set()
    silent = ("never", (1, 1), (1, 11), None)
    # only b reports, yet a is missed; b's failed run does not count
    assert runs(("b", (1, 12), 0), ("b", (1, 21), 0)) == {silent, ("a", (1, 1), (1, 11), None)}
    # a late record of a proves that it was silent for a shorter time
    assert runs(("a", (1, 9), 0)) == {silent, ("a", (1, 9), (1, 19), None)}
    assert runs(("a", (1, 19), 0), ("a", (1, 19), 0)) == {silent}
    assert runs() == {silent}


def test_bad_workbooks_are_reported(spark, scratch_dir):
    """Workbooks with shared strings, as office programs write them; one is cut short and one is missing."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = ["汽车品牌", "车型", "售价", "甲", "911", "12万"]
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1"><v>202401</v></c>'
             '<c r="E1"><v>2.02402E5</v></c></row><row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="s"><v>4</v></c><c r="E2"><v>12.5</v></c></row>')
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="S" sheetId="1" r:id="x"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="x" Target="/xl/worksheets/s.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{"".join(f"<si><t>{s}</t></si>" for s in strings)}</sst>')
        book.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>')
    at, files = dt.datetime(2024, 3, 1), []
    for n, content in enumerate([packed.getvalue(), packed.getvalue()[:300], None], 1):
        files.append(WideFile(f"{scratch_dir}/{n}.xlsx", n, f"s{n}", "monthly", at, at))
        if content:
            with open(files[-1].path, "wb") as file:
                file.write(content)
    manifest, lines = read_workbooks(spark, files)
    data = SalesData(spark, tables=Tables(spark, overrides={"landed_files": manifest, "monthly_lines": lines, "weekly_lines": lines.limit(0)}))
    assert {(r.file_id, r.error) for r in data.ingest_report.collect()} == {(1, None), (2, "no_lines"), (3, "no_lines")}
    assert {(r.source, r.brand, r.model, r.period.month, r.sales) for r in data.monthly_facts.collect()} == {
        ("s1", "甲", "911", 1, 0.0), ("s1", "甲", "911", 2, 12.5)}
