"""Golden results on small invented panels (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from salespanel.plans import facts, monthly
from tests.landing import write_landing

MONTHLY_SMALL = """
汽车品牌,车型,售价,202301,202302,202303,202304,202305,202306,202307,202308,202309,202310,202311,202312,202401,202402
甲,A1,10-15万,1000,800,100,100,100,100,100,100,100,100,100,100,1100,400
甲,A1,16-20万,200,,,,,,,,,,,,200,
甲,A2,暂无报价,400,200,50,50,50,50,50,50,50,50,50,50,400,350
乙,B1,30万,,,10,10,10,10,10,10,10,10,10,10,500,
丙,A1,,400,250,,,,,,,,,,,NA,250
"""

WEEKLY_SMALL = """
汽车品牌,车型,售价,2024-12-16,2024-12-23,2024-12-30,2025-01-06
甲,A1,10-15万,500,400,,600
甲,A2,暂无报价,25,25,25,25
乙,B1,30万,1,,,
乙,B2,32万,,1,,
乙,B3,35万,,,1,
丁,D1,8万,,,,
"""


def drop_column(csv_text: str, header: str) -> str:
    rows = [r.split(",") for r in csv_text.strip("\n").split("\n")]
    i = rows[0].index(header)
    return "\n".join(",".join(r[:i] + r[i + 1:]) for r in rows)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    return write_landing(
        spark,
        folder,
        [
            {"file_id": 1, "source": "m_src", "grain": "monthly", "csv": MONTHLY_SMALL},
            {"file_id": 2, "source": "w_src", "grain": "weekly", "csv": WEEKLY_SMALL},
        ],
    )


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_facts(spark, small):
    f = facts.monthly_facts(spark, small)
    assert f.count() == 70
    assert f.agg({"sales": "sum"}).first()[0] == 8050.0


def test_brand_yoy_values(spark, small):
    y = {(r.brand, r.period): r for r in monthly.brand_yoy(spark, small).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert (y[("甲", jan)].sales, y[("甲", jan)].prior_sales, y[("甲", jan)].yoy_pct) == (1700, 1600, 6.25)
    assert y[("甲", feb)].yoy_pct == -25.0
    assert y[("乙", jan)].yoy_pct == math.inf
    assert y[("乙", feb)].yoy_pct is None
    assert y[("丙", jan)].yoy_pct == -100.0 and y[("丙", feb)].yoy_pct == 0.0
    assert all(r.prior_sales is None for k, r in y.items() if k[1].year == 2023)
    z = {(r.brand, r.period): r.yoy_pct for r in monthly.brand_yoy_zero_as_null(spark, small).collect()}
    assert z[("乙", jan)] is None and z[("甲", jan)] == 6.25


def test_market_yoy_and_text(spark, small):
    m = {r.period: r.yoy_pct for r in monthly.market_yoy(spark, small).collect()}
    assert m[dt.date(2024, 1, 1)] == 10.0 and m[dt.date(2024, 2, 1)] == -20.0
    t = {(r.brand, r.period): (r.sales_text, r.yoy_text) for r in monthly.formatted_brand_yoy(spark, small).collect()}
    assert t[("甲", dt.date(2024, 1, 1))] == ("1,700", "6.2%")
    assert t[("乙", dt.date(2024, 1, 1))] == ("500", "inf%")
    assert t[("乙", dt.date(2024, 2, 1))] == ("0", "")
    assert t[("丙", dt.date(2024, 1, 1))] == ("0", "-100.0%")


def test_model_table_with_totals(spark, small):
    table = monthly.model_monthly_table(spark, small).where("brand = '甲'")
    got = {(r.model, r.is_total, r.period): r.sales for r in table.collect()}
    assert got[("A1", False, dt.date(2023, 1, 1))] == 1200
    assert got[("A2", False, dt.date(2024, 2, 1))] == 350
    assert got[("Total", True, dt.date(2023, 1, 1))] == 1600
    assert got[("Total", True, dt.date(2024, 1, 1))] == 1700
    assert table.count() == 3 * 14


def test_brand_stack(spark, small):
    s = {r.brand: (r.stack_lo, r.stack_hi, r.market_yoy_pct)
         for r in monthly.brand_stack_with_yoy(spark, small).where("period = DATE'2024-01-01'").collect()}
    assert s == {"丙": (0.0, 0.0, 10.0), "乙": (0.0, 500.0, 10.0), "甲": (500.0, 2200.0, 10.0)}


def test_compare_table(spark, small):
    t = monthly.brand_compare_table(spark, small, brands=["甲", "乙"])
    assert t.columns == ["period", "甲_sales", "甲_yoy_pct", "乙_sales", "乙_yoy_pct"]
    first = t.first()
    assert tuple(first) == (dt.date(2024, 2, 1), 750.0, -25.0, 0.0, None)
    assert t.count() == 14
    assert monthly.brand_compare_table(spark, small, brands=["乙", "甲"]).columns[1] == "乙_sales"
    with pytest.raises(ValueError):
        monthly.brand_compare_table(spark, small, brands=["甲", "甲"])


def test_model_month_matrix(spark, small):
    m = monthly.model_month_matrix(spark, small, brand="甲", source="m_src", formatted=True)
    rows = m.collect()
    assert [r.model for r in rows] == ["A1", "A2", "Total"]
    assert rows[0]["2023-01-01"] == "1,200" and rows[2]["2024-01-01"] == "1,700"


def test_null_model_and_total_named_model(spark, tmp_path):
    extra = MONTHLY_SMALL.rstrip("\n") + "\n甲,,x,7" + "," * 13 + "\n甲,Total,y" + ",1" * 14 + "\n,Z9,z" + ",5" * 14 + "\n"
    folder = write_landing(spark, str(tmp_path), [{"file_id": 1, "source": "m_src", "grain": "monthly", "csv": extra}])
    totals = {r.period: r.sales for r in monthly.brand_monthly_totals(spark, folder).where("brand = '甲'").collect()}
    assert totals[dt.date(2023, 1, 1)] == 1608
    table = monthly.model_monthly_table(spark, folder).where("brand = '甲' AND period = DATE'2023-01-01'")
    got = {(r.model, r.is_total): r.sales for r in table.collect()}
    assert got == {("A1", False): 1200, ("A2", False): 400, ("Total", False): 1, ("Total", True): 1601}
    assert facts.monthly_facts(spark, folder).count() == 70 + 3 * 14
    assert monthly.brand_monthly_totals(spark, folder).where("brand IS NULL").count() == 0


def test_rounded_cells_then_total(spark, tmp_path):
    csv_text = "汽车品牌,车型,售价,202401\n甲,A,p,0.5\n甲,B,p,0.5\n"
    folder = write_landing(spark, str(tmp_path), [{"file_id": 1, "source": "m_src", "grain": "monthly", "csv": csv_text}])
    got = rows_of(monthly.model_monthly_table(spark, folder), "model", "is_total", "sales")
    assert got == [("A", False, 0.0), ("B", False, 0.0), ("Total", True, 0.0)]


def test_totals_as_of_an_earlier_moment(spark, tmp_path):
    base = dt.datetime(2024, 3, 1)
    old = "汽车品牌,车型,售价,202401\n甲,A,p,1\n"
    new = "汽车品牌,车型,售价,202401\n甲,A,p,9\n"
    folder = write_landing(spark, str(tmp_path), [
        {"file_id": 1, "source": "m_src", "grain": "monthly", "csv": old, "collected_at": base},
        {"file_id": 2, "source": "m_src", "grain": "monthly", "csv": new, "collected_at": base + dt.timedelta(days=30)},
    ])
    before = monthly.brand_totals_as_of(spark, folder, as_of=base + dt.timedelta(days=10)).collect()
    assert [(r.file_id, r.sales) for r in before] == [(1, 1.0)]
    latest = monthly.brand_totals_as_of(spark, folder).collect()
    assert [(r.file_id, r.sales) for r in latest] == [(2, 9.0)]
    assert monthly.brand_totals_as_of(spark, folder, as_of=base - dt.timedelta(days=1)).count() == 0
