"""Reports against figures worked out by hand, on a small landing area (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from salespanel.plans import  monthly
from tests.landing import write_landing

HEAD = "汽车品牌,车型,售价,"
AT = dt.datetime(2025, 1, 10)
JAN, FEB, NEXT = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 1, 1)
WEEK_1, WEEK_2 = dt.date(2024, 12, 30), dt.date(2025, 1, 6)

THREE_MONTHS = f"{HEAD}202301,202302,202401\n甲,A,,10,20,15\n甲,B,,30,0,45\n乙,C,,60,20,0"
THIRTEEN_MONTHS = f"{HEAD}{','.join(str(202301 + m) for m in range(12))},202401\n甲,A,,8{',1' * 11},12\n丙,D,{',' * 13}"
TWO_WEEKS = f"{HEAD}2024-12-30,2025-01-06\n甲,A,1万,3,4\n甲,B,2万,1,\n甲 ,A,,5,5\n,X,,9,9"


def run(run_id: int, batch: int, source: str, day: int, start: int, minutes: int | None, code: int | None) -> tuple:
    at = AT - dt.timedelta(days=9 - day) + dt.timedelta(minutes=start)
    return run_id, batch, source, "c.py", at, None if minutes is None else at + dt.timedelta(minutes=minutes), code, None


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    files = [("a", "monthly", THREE_MONTHS, 1), ("b", "monthly", THIRTEEN_MONTHS, 2), ("w", "weekly", TWO_WEEKS, 99)]
    runs = [run(1, 1, "a", 1, 0, 10, 0), run(1, 1, "a", 1, 0, 10, 0), run(2, 1, "b", 1, 5, 20, 1), run(3, 2, "a", 2, 0, None, None),
            run(4, 3, "w", 3, 0, 1, 0)]
    return write_landing(
        spark, str(tmp_path_factory.mktemp("worked")),
        [{"file_id": n, "source": s, "grain": g, "csv": text, "run_id": r, "collected_at": AT} for n, (s, g, text, r) in enumerate(files)],
        sources=[("a", "monthly", "h", "c.py", True), ("b", "monthly", "h", "c.py", True), ("w", "weekly", "h", "c.py", True),
                 ("idle", "weekly", "h", "c.py", False)],
        runs=runs,
    )


def rows(df, *columns) -> set[tuple]:
    found = df.collect()
    result = {tuple(r[c] for c in columns) for r in found}
    assert len(result) == len(found)
    return result


def test_market(spark, landed):
    assert rows(monthly.market_yoy_calendar(spark, landed).where("source = 'a'"), "period", "sales", "prior_sales", "yoy_pct") == {
        (JAN, 100.0, None, None), (FEB, 40.0, None, None), (NEXT, 60.0, 100.0, -40.0)}
    assert rows(monthly.brand_market_share(spark, landed).where("source = 'a'"), "brand", "period", "share_pct") == {
        ("甲", JAN, 40.0), ("甲", FEB, 50.0), ("甲", NEXT, 100.0), ("乙", JAN, 60.0), ("乙", FEB, 50.0), ("乙", NEXT, 0.0)}
    assert rows(monthly.source_brand_spread(spark, landed), "brand", "period", "n_sources", "min_sales", "max_sales", "spread_pct") == {
        ("甲", JAN, 2, 8.0, 40.0, 80.0), ("甲", FEB, 2, 1.0, 20.0, 95.0), ("甲", NEXT, 2, 12.0, 60.0, 80.0)}


def test_models(spark, landed):
    grown = monthly.model_yoy(spark, landed).where("prior_sales IS NOT NULL")
    assert rows(grown, "source", "model", "period", "sales", "prior_sales", "yoy_pct") == {
        ("b", "A", NEXT, 12.0, 8.0, 50.0), ("b", "D", NEXT, 0.0, 0.0, None)}
    assert rows(monthly.model_share_by_month(spark, landed).where("source = 'a'"), "model", "period", "share_pct") == {
        ("A", JAN, 25.0), ("B", JAN, 75.0), ("A", FEB, 100.0), ("B", FEB, 0.0), ("A", NEXT, 25.0), ("B", NEXT, 75.0),
        ("C", JAN, 100.0), ("C", FEB, 100.0), ("C", NEXT, None)}
    assert rows(monthly.models_per_brand(spark, landed), "source", "brand", "n_models", "n_selling") == {
        ("a", "甲", 2, 2), ("a", "乙", 1, 0), ("b", "甲", 1, 1), ("b", "丙", 1, 0)}
