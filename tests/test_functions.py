"""Column rules: cells, period headers, rounding, growth, shares and display text."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from salespanel.functions import cells, numbers, periods


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_cell_kinds(spark):
    values = [None, "", "   ", "NA", "#N/A", "nan", "None", "12", " 7 ", "-3", "+4", "2.50", "1,234", "约300",
              "０１２", "12..5", "+-7", "3 0", "N.A.", "1.", ".5", "5\n"]
    kinds = one_col(spark, values, "string", cells.cell_kind)
    assert kinds == ["empty", "empty", "empty", "token", "token", "token", "token", "integer", "integer",
                     "negative", "integer", "decimal", "bad", "bad", "bad", "bad", "bad", "bad", "bad", "bad",
                     "bad", "bad"]


def test_cell_sales(spark):
    sales = one_col(spark, [None, " ", "NA", "12", " -3.5 ", "+4"], "string", cells.cell_sales)
    assert sales == [0.0, 0.0, 0.0, 12.0, -3.5, 4.0]


def test_bad_cell_count_matches_cell_by_cell(spark):
    # Made-up cell arrays, including a cell holding the join separator.
    rows = [(["1", None, " ", "NA", "-2.5"],), (["1", "abc", "1,234"],), ([],), (["1\u00012"],),
            (["12..5", "nan", "None", "1."],)]
    df = spark.createDataFrame(rows, "c array<string>")
    got = [r[0] for r in df.select(cells.count_bad_cells(F.col("c"))).collect()]
    assert got == [0, 2, 0, 1, 2]


def test_month_headers(spark):
    got = one_col(spark, ["202401", "202413", "202400", "20241", "notes", " 202401", "２０２４０１"], "string",
                  periods.parse_month_header)
    assert got == [dt.date(2024, 1, 1), None, None, None, None, None, None]


def test_week_headers(spark):
    got = one_col(spark, ["2024-01-07", "2024-1-7", "2024/1/7", "20240107", "2023-02-29", "第53周", "2024-01-07 "],
                  "string", periods.parse_week_header)
    assert got == [dt.date(2024, 1, 7)] * 4 + [None, None, None]


def test_iso_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(periods.iso_year(F.col("d")), periods.iso_week(F.col("d"))).collect()]
    assert got == [(2025, 1), (2020, 53)]


def test_round_half_even_on_doubles(spark):
    values = [17 / 2000 * 100, 143 / 2000 * 100, 6.25, 0.5, 1.5, -0.04]
    got = one_col(spark, values, "double", lambda c: numbers.round_half_even(c, 1))
    assert got[:4] == [0.8, 7.2, 6.2, 0.5]
    assert one_col(spark, [0.5, 1.5, 2.5], "double", numbers.round_half_even) == [0.0, 2.0, 2.0]


def test_growth_rules(spark):
    df = spark.createDataFrame([(1700.0, 1600.0), (500.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (3.0, None)],
                               "s double, p double")
    inf = [r[0] for r in df.select(numbers.growth_pct(F.col("s"), F.col("p"))).collect()]
    null = [r[0] for r in df.select(numbers.growth_pct(F.col("s"), F.col("p"), "null")).collect()]
    assert inf[0] == 6.25 and inf[1] == math.inf and inf[2] == -math.inf and inf[3] is None and inf[4] is None
    assert null[1:] == [None, None, None, None]


def test_share_rules(spark):
    df = spark.createDataFrame([(1500.0, 1600.0), (0.0, 0.0), (2.0, 0.0), (1.0, 3.0)], "s double, t double")
    got = [r[0] for r in df.select(numbers.share_pct(F.col("s"), F.col("t"))).collect()]
    assert got == [93.8, None, math.inf, 33.3]


def test_display_text(spark):
    pct = one_col(spark, [None, -math.inf, math.inf, -0.04, 1234.5, 6.25, -25.0], "double", numbers.format_pct)
    assert pct == ["", "-inf%", "inf%", "-0.0%", "1234.5%", "6.2%", "-25.0%"]
    units = one_col(spark, [1234.4, -1234.0, -0.2, 0.5, 1234567.0], "double", numbers.format_units)
    assert units == ["1,234", "-1,234", "0", "0", "1,234,567"]
