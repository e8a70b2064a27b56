"""Properties over generated wide panels (all values made up by hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salespanel.plans import facts, monthly
from tests.landing import write_landing

BRANDS = ["甲", "乙", "丙", "Total", " 甲"]
MODELS = ["A", "B", "NA", "Mini EV"]
CELLS = st.one_of(st.none(), st.just(" "), st.sampled_from(["NA", "nan", "None"]),
                  st.integers(-5, 2000).map(str), st.decimals(0, 500, places=1).map(str))


def months(n: int) -> list[str]:
    out, y, m = [], 2022, 1
    for _ in range(n):
        out.append(f"{y}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@st.composite
def panels(draw):
    n_periods = draw(st.integers(13, 26))
    n_lines = draw(st.integers(1, 8))
    rows = []
    for _ in range(n_lines):
        brand = draw(st.sampled_from(BRANDS))
        model = draw(st.one_of(st.none(), st.sampled_from(MODELS)))
        cells = [draw(CELLS) for _ in range(n_periods)]
        rows.append((brand, model, "p", cells))
    return months(n_periods), rows


def to_csv(header: list[str], rows) -> str:
    lines = ["汽车品牌,车型,售价," + ",".join(header)]
    for brand, model, price, cells in rows:
        lines.append(",".join([brand, model or "", price] + [c or "" for c in cells]))
    return "\n".join(lines)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(panel=panels())
def test_panel_properties(spark, tmp_path_factory, panel):
    header, rows = panel
    folder = write_landing(spark, str(tmp_path_factory.mktemp("p")), [
        {"file_id": 1, "source": "m_src", "grain": "monthly", "csv": to_csv(header, rows),
         "collected_at": dt.datetime(2024, 6, 1)}])
    f = facts.monthly_facts(spark, folder)
    # one fact per line and period
    assert f.count() == len(rows) * len(header)
    # brand totals add up to the facts of named brands
    named = f.where(F.col("brand").isNotNull()).agg(F.sum("sales")).first()[0] or 0.0
    totals = monthly.brand_monthly_totals(spark, folder).agg(F.sum("sales")).first()[0] or 0.0
    assert abs(named - totals) < 1e-6
    # a total row equals the sum of its rounded cells
    table = monthly.model_monthly_table(spark, folder)
    cells = table.where(~F.col("is_total")).groupBy("brand", "period").agg(F.sum("sales").alias("s"))
    tot = table.where(F.col("is_total")).select("brand", "period", F.col("sales").alias("t"))
    assert cells.join(tot, ["brand", "period"], "full").where("s IS NULL OR t IS NULL OR s <> t").count() == 0
    # on a gap-free file both lag modes agree
    rows_yoy = monthly.brand_yoy(spark, folder).select("brand", "period", "prior_sales")
    cal_yoy = monthly.brand_yoy_calendar(spark, folder).select("brand", "period", F.col("prior_sales").alias("c"))
    assert rows_yoy.join(cal_yoy, ["brand", "period"]).where("NOT (prior_sales <=> c)").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tests.compare import diff

    base = monthly.brand_yoy(spark, odd).toPandas()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = monthly.brand_yoy(spark, odd).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert diff(base, again) is None
