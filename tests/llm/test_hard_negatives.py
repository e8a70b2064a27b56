"""Hard negatives against a comparison of all vectors (values made up)."""

from __future__ import annotations

import numpy as np
import pytest

from salespanel.llm import hard_negatives


def expected(rows: list[tuple], every: int) -> list[tuple]:
    kept = {i: (label, np.floor(np.array(v) * 256)) for i, label, v in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for a, (label, anchor) in kept.items():
        if a % every:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, (other, v) in kept.items() if i != a and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found += [(a, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_match_a_full_comparison(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 4)
    draw = np.random.default_rng(seed)
    values = np.round(draw.normal(0, 0.3, (500, 6)), 1)  # coarse values, so that many scores are equal
    values[40:60] = values[0]
    rows = [(n, int(draw.integers(0, 4)), v.tolist()) for n, v in enumerate(values)]
    rows += [(510, None, [0.1] * 6), (520, 1, None), (530, 1, [0.1] * 5 + [None]), (540, 2, [float("nan")] * 6),
             (550, 2, [float("inf")] * 6), (560, 3, [0.5, 0.5]), (570, 3, [0.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    want = expected(rows, 10)
    found = hard_negatives.hard_negatives(frame.unionByName(frame.where("vec_id < 50")), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == want and want
    assert hard_negatives.hard_negatives(frame.limit(0), "vec_id % 10 = 0").collect() == []


def test_reading_stops_at_the_threshold():
    draw = np.random.default_rng(3)
    values = np.floor(draw.normal(0, 1, (4000, 1)) * [[250, -240, 5]] + draw.normal(0, 3, (4000, 3)))
    lists = hard_negatives.SortedLists(np.arange(4000), np.zeros(4000, int), values)
    anchor = np.array([200.0, -200.0, 1.0])
    (best,), read = lists.best(anchor, np.ones(4000, bool), [(-np.inf, np.inf)], 5)
    assert best.tolist() == np.lexsort((np.arange(4000), -(values @ anchor)))[:5].tolist()
    assert read < 200
