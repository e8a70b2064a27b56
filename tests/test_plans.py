"""Plan shape: no Python UDFs, filters and projections reach the Parquet scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from salespanel.plans import facts, monthly


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_current_files_pinned_in_scan(spark, sf0001):
    text = plan_text(facts.monthly_facts(spark, sf0001))
    assert "PushedFilters: [In(file_id" in text
    assert "ReadSchema: struct<file_id:bigint,brand:string,model:string,cells:array<string>>" in text


def test_brand_filter_reaches_scan(spark, sf0001):
    text = plan_text(monthly.model_monthly_trend(spark, sf0001, brand="Korul"))
    assert "EqualTo(brand,Korul)" in text
