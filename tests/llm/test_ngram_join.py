"""The n-gram join against a comparison of all pairs (texts made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salespanel.llm import ngram_join


def shingles(text: str | None, n: int) -> set:
    found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {b" ".join(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def expected(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int, int]]:
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def corpus(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "two words", "two words", "a b c d", "a b c d e"]
    passage = " ".join(f"p{draw.randrange(50)}" for _ in range(30))
    for _ in range(25):
        base = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(5, 120))]
        for _ in range(draw.randrange(1, 9)):  # a chain of edits, so that only neighbours are similar
            texts.append(" ".join(base))
            for _ in range(draw.randrange(0, 3)):
                base[draw.randrange(len(base))] = f"w{draw.randrange(300)}"
        texts.append(passage + " " + " ".join(base[:10]))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "block"), [(1, 1_000_000), (2, 60)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(ngram_join, "SHARED_BY_BLOCKS", 2)
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 2000)
    texts = corpus(seed)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    found = ngram_join.ngram_groups(docs, words=4, percent=85).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected(texts, 4, 85)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c\td e f"), (2, "quite another text here")], "doc_id long, text string")
    found = ngram_join.ngram_groups(docs, words=4, percent=85).collect()
    assert len(found) == 4 and {r.component_id for r in found if r.doc_id == 1} == {1}
    assert ngram_join.ngram_groups(docs.limit(0)).collect() == []


def test_tree_finds_every_group():
    draw = np.random.default_rng(5)
    for _ in range(40):
        base = draw.choice(60, 30, replace=False)
        sets = [np.unique(np.where(draw.random(30) < draw.choice([0.02, 0.1, 0.4]), draw.integers(0, 60, 30), base)).astype(np.uint64) for _ in range(25)]
        sizes = np.array([len(s) + draw.integers(0, 2) for s in sets])
        group = np.arange(25)
        for i in range(25):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 180 * common >= 80 * (sizes[i] + sizes[j]):
                    group[group == group[i]] = group[j]
        linked = np.arange(25)
        for i, j in ngram_join.join_in_tree(sets, sizes, 80):
            assert 180 * len(np.intersect1d(sets[i], sets[j])) >= 80 * (sizes[i] + sizes[j])
            linked[linked == linked[i]] = linked[j]
        assert len({*zip(group.tolist(), linked.tolist())}) == len(set(group.tolist())) == len(set(linked.tolist()))
