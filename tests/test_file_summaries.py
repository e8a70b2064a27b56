"""Summaries of new files, on made-up lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from salespanel.functions.cells import count_bad_cells
from salespanel.operators import validation
from salespanel.plans.refresh import FileSummaries
from salespanel.sources.tables import LANDED_FILES_SCHEMA, LINES_SCHEMA, Tables


def test_bad_cells_are_searched_only_in_files_that_have_some(spark, scratch_dir, monkeypatch):
    landed = datetime(2024, 8, 1)
    files = [(i, i, "s", "monthly", f"f{i}", ["brand", "model", "price"], ["2024-01"], landed, landed) for i in (1, 2)]
    lines = [(1, "b", "m", "p", ["3"]), (2, "b", "m", "p", ["1,234"]), (2, "b", "n", "p", ["4"])]
    tables = Tables(spark, overrides={
        "landed_files": spark.createDataFrame(files, LANDED_FILES_SCHEMA),
        "monthly_lines": spark.createDataFrame(lines, LINES_SCHEMA),
        "weekly_lines": spark.createDataFrame([], LINES_SCHEMA),
    })
    searched = []
    search = validation.bad_cells
    monkeypatch.setattr(validation, "bad_cells", lambda f, m, w: searched.append(m) or search(f, m, w))
    summaries = FileSummaries(spark, scratch_dir)
    assert summaries.add_new_files(tables) == 2
    assert [(r["file_id"], r["model"], r["cell"]) for r in summaries.read("bad_cells").collect()] == [(2, "m", "1,234")]
    assert searched[0].agg(F.collect_set("file_id").alias("ids")).first()["ids"] == [2]
    search_plan = searched[0].where(count_bad_cells(F.col("cells")) > 0)._jdf.queryExecution().optimizedPlan().toString()
    # the files are picked before their lines are searched
    assert "RLIKE" in search_plan
    assert not [step for step in search_plan.splitlines() if "Filter" in step and "RLIKE" in step]


def test_bad_cells_counted_by_kind_give_the_same_line_statistics(spark):
    lines = spark.createDataFrame(
        [(1, "b", None, "p", ["3", None]), (1, "b", "m", "p", ["1,234", "x", " "]), (2, None, "m", "p", ["NaN", "-5"]), (3, "b", "m", "p", [])],
        LINES_SCHEMA,
    ).withColumn("grain", F.lit("monthly"))
    counted = validation.line_stats(lines, validation.file_kind_counts(lines)).orderBy("file_id")
    assert counted.collect() == validation.line_stats(lines).orderBy("file_id").collect()
    assert [r["n_bad_cells"] for r in counted.collect()] == [2, 0, 0]


def test_only_summaries_of_the_two_tables_are_stacked(spark):
    monthly = spark.createDataFrame([(1, "b", None, "p", ["3", None, "x"]), (1, None, "m", "p", ["4"])], LINES_SCHEMA)
    weekly = spark.createDataFrame([(2, "b", "m", "p", ["NaN"]), (1, "b", "m", "p", ["5"])], LINES_SCHEMA)
    for summary in (validation.file_kind_counts, validation.line_stats):
        found = validation.of_both_tables(summary, monthly, weekly)
        assert sorted(found.collect()) == sorted(summary(validation.tagged_lines(monthly, weekly)).collect())
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan.split("Union")[0] and plan.split("Union")[1].count("Aggregate") == 2
