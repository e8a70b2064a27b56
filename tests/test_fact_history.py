"""The fact history on made-up snapshots."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salespanel.constants import ID_HEADER, MISSING_TOKENS
from salespanel.functions.cells import cell_sales, valid_cell_sales
from salespanel.sources.tables import LANDED_FILES_SCHEMA, LINES_SCHEMA, Tables


@pytest.fixture()
def tables(spark):
    header = ["202401", "202402"]
    files = [
        (i, i, "s", "monthly", f"f{i}", [*ID_HEADER], header, datetime(2024, 8, i), datetime(2024, 8, i)) for i in (1, 2, 3, 4)
    ]
    lines = [
        (1, "b", "m", "p", ["3", None]), (1, "b", "m", "p", ["3", None]), (1, None, None, None, ["NaN", " -2.5 "]),
        (2, "b", "m", "p", ["3", None]), (2, "b", "m", "p", ["3", None]), (2, None, None, None, ["NaN", " -2.5 "]),  # sent again
        (3, "b", "m", "p", ["1,234", "4"]),  # a bad cell
    ]
    return Tables(spark, overrides={
        "landed_files": spark.createDataFrame(files, LANDED_FILES_SCHEMA),
        "monthly_lines": spark.createDataFrame(lines, LINES_SCHEMA),
        "weekly_lines": spark.createDataFrame([], LINES_SCHEMA),
    })


def test_cells_of_valid_files_read_alike(spark):
    texts = [None, "", "  ", "0", "12", " 7 ", "+4", "-3", "-2.50", "007", "9" * 30, *MISSING_TOKENS]
    rows = spark.createDataFrame([(t,) for t in texts], "cell string")
    for r in rows.select("cell", cell_sales(F.col("cell")).alias("a"), valid_cell_sales(F.col("cell")).alias("b")).collect():
        assert r["a"] == r["b"], r["cell"]
