"""Kept weeks, months added up from weeks, and files that lost models (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from salespanel.operators import truncation

HEAD = "汽车品牌,车型,售价,"
AT = dt.datetime(2024, 3, 1)


def weekly_file(file_id: int, day: int, periods: str, *lines: str, source: str = "w_src") -> dict:
    return {"file_id": file_id, "source": source, "grain": "weekly", "csv": "\n".join([HEAD + periods, *lines]),
            "collected_at": AT + dt.timedelta(days=day)}


FIRST = weekly_file(1, 0, "2024-02-05,2024-02-12", "甲,A,1万,1,2", "甲,B,,3,NA")
SECOND = weekly_file(2, 7, "2024-02-12,2024-02-19", "甲,A,1万,20,30", "甲,A,1万,20,30")
LATE = weekly_file(3, 3, "2024-01-29,2024-02-12,2024-02-19", "甲,A,1万,5,6,7")
BROKEN = weekly_file(4, 9, "2024-02-19", "甲,A,1万,many")


def figures(df) -> list[tuple]:
    return sorted((r.file_id, r.period.strftime("%m-%d"), r.model, r.sales) for r in df.collect())


def plain_verdicts(files: list[tuple[int, set]], max_lost: float) -> list[tuple]:
    """One source's files judged one after the other, as the rule is worded."""
    base, found = None, []
    for file_id, models in files:
        lost = None if base is None else len(base[1] - models)
        share = None if base is None else lost / len(base[1])
        truncated = share is not None and share > max_lost
        found.append((file_id, len(models), base and base[0], lost, share, truncated))
        base = base if truncated else (file_id, models)
    return found


def test_verdicts_follow_from_the_ones_before(spark):
    draw, catalogues = np.random.default_rng(3), {}
    catalogues["steady"] = [set(range(n, 10 + n)) for n in range(9)]
    catalogues["never_back"] = [set(range(10))] * 3 + [set(range(5))] * 11
    catalogues["back"] = [set(range(10)), {1}, {1, 2}, {1}, set(), set(range(8)), {3}, set(range(8))]
    catalogues["back"][4] = {99}
    for n in range(8):
        catalogues[f"r{n}"] = [{int(m) for m in draw.choice(12, draw.integers(1, 12), replace=False)} for _ in range(draw.integers(1, 25))]
    files, models, want = [], [], set()
    for source, sets in catalogues.items():
        ids = [len(files) + k for k in range(len(sets))]
        # several files share a time of collection, and their ids decide
        files += [(i, source, AT + dt.timedelta(days=12 * (k // 2)), AT) for k, i in enumerate(ids)]
        models += [(i, None if m == 1 else f"b{m % 2}", None if m == 2 else str(m)) for i, s in zip(ids, sets) for m in s]
        want |= {(source, *v) for v in plain_verdicts([*zip(ids, sets)], 0.3)}
    found = truncation.truncated_files(
        spark.createDataFrame(files, "file_id long, source string, collected_at timestamp_ntz, landed_at timestamp_ntz"),
        spark.createDataFrame(models, "file_id long, brand string, model string"), 0.3)
    assert {(r.source, r.file_id, r.n_models, r.base_file_id, r.n_lost, r.lost_share, r.truncated) for r in found.collect()} == want
    assert sum(v[-1] for v in want) > 20
