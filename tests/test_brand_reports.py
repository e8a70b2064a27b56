"""Hand-worked cases of the estimate, ranking, price, spelling and withdrawal jobs (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from salespanel.plans import brands, estimates, monthly, refresh
from tests.landing import write_landing

JANUARY_FILE = """
汽车品牌,车型,售价,202311,202312
甲,A1,10万,90,40
甲,A1,10万,10,10
乙,B1,8万,30,20
"""
FEBRUARY_FILE = """
汽车品牌,车型,售价,202311,202312,202401
甲,A1,10万,100,80,60
乙,B1,8万,30,20,10
乙,B2,8万,,,70
"""
MARCH_FILE = """
汽车品牌,车型,售价,202311,202312,202401,202402
甲,A1,10万,100,100,90,50
乙,B1,8万,30,20,15,5
 乙 ,B2,8万,,,70,50
"""
WEEKLY_FILE = """
汽车品牌,车型,售价,2024-02-26,2024-03-04
甲,A1,10-20万,30,
甲,A2, 5.5万 ,10,10
甲,A3,暂无报价,4,
乙,B1,约8万,1,2
"""


def month(n: int, year: int = 2024) -> dt.date:
    return dt.date(year, n, 1)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    files = [
        {"file_id": n, "source": "m_src", "grain": "monthly", "csv": text, "collected_at": dt.datetime(2024, at, 10)}
        for n, at, text in [(1, 1, JANUARY_FILE), (2, 2, FEBRUARY_FILE), (3, 3, MARCH_FILE)]
    ]
    # the same file sent again a day later
    files.append(files[2] | {"file_id": 4, "landed_at": dt.datetime(2024, 3, 11)})
    files.append({"file_id": 5, "source": "w_src", "grain": "weekly", "csv": WEEKLY_FILE})
    return write_landing(spark, str(tmp_path_factory.mktemp("landed")), files)


def test_provisional_estimate(spark, landed):
    rows = estimates.provisional_sales_estimate(spark, landed).where("brand = '甲'").collect()
    got = {r.period: (r.age, r.factor, r.estimate) for r in rows}
    # At age 1: December in the January file (50 and 20, settled at 100 and 20) and January in the February
    # file (60 and 10, settled at 90 and 15). B2 is listed under another spelling now and does not count.
    factor = (100 + 20 + 90 + 15) / (50 + 20 + 60 + 10)
    assert got[month(2)] == (1, factor, 50 * factor)
    # At age 2: November in the January file (100 and 30) and December in the February file (80 and 20).
    factor = (100 + 30 + 100 + 20) / (100 + 30 + 80 + 20)
    assert got[month(1)] == (2, factor, 90 * factor)
    assert got[month(11, 2023)] == (4, None, None)


def test_ranking_shares_places(spark, landed):
    rows = monthly.model_sales_ranking(spark, landed).where("period >= DATE'2024-01-01'").collect()
    got = {(r.model, r.period.month): (r.place, r.prior_place, r.places_gained) for r in rows}
    assert got == {("A1", 1): (1, 1, 0), ("B2", 1): (2, 3, 1), ("B1", 1): (3, 2, -1),
                   ("A1", 2): (1, 1, 0), ("B2", 2): (1, 2, 1), ("B1", 2): (3, 3, 0)}


def test_one_spelling_per_brand(spark, landed, scratch_dir):
    rows = brands.unify_brand_names(spark, landed, out_dir=scratch_dir).where("model = 'B2'").collect()
    assert {(r.raw_brand, r.brand) for r in rows} == {(" 乙 ", "乙")}
    spellings = spark.read.parquet(f"{scratch_dir}/brand_spellings").collect()
    assert {(r.raw_brand, r.brand) for r in spellings} == {("甲", "甲"), ("乙", "乙"), (" 乙 ", "乙")}


def test_spelling_follows_the_lines(spark):
    counts = [("ABC", 3), ("abc ", 2), ("abc", 2), ("Xy", 1), ("XY", 1), (None, 9)]
    rows = brands.spellings_of(spark.createDataFrame(counts, "brand string, n_lines long")).collect()
    assert {r.raw_brand: r.brand for r in rows} == {"ABC": "abc", "abc ": "abc", "abc": "abc", "Xy": "XY", "XY": "XY"}


def test_lines_may_arrive_after_their_file(spark, tmp_path, scratch_dir):
    header = FEBRUARY_FILE.strip().split("\n")[0]
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    file = {"file_id": 1, "source": "m_src", "grain": "monthly"}
    write_landing(spark, early, [file | {"csv": header}])
    write_landing(spark, late, [file | {"csv": FEBRUARY_FILE}])
    for folder, n in [(early, 0), (early, 0), (late, 9), (late, 9)]:
        data, summaries = refresh.load_new_files(spark, folder, scratch_dir)
        assert data.monthly_facts.count() == n
        assert [r.ok for r in summaries.checked().collect()] == [n > 0]
