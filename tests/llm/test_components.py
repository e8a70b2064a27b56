"""Connected components of made-up graphs."""

from __future__ import annotations

import random

from salespanel.llm import components


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    group = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {node: low if g == high else g for node, g in group.items()}
    return group


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    edges = [(777, 777), (5000, 4000), (4000, 5000), (5000, 4000)]
    for low, n_edges in ((0, 40), (1000, 90), (2000, 200)):  # loose, in between and dense
        edges += [(low + draw.randrange(120), low + draw.randrange(120)) for _ in range(n_edges)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(smallest_reachable(edges).items())


def test_a_long_chain_takes_few_steps_of_known_size(spark, monkeypatch, capsys):
    ids = list(range(600))
    random.Random(1).shuffle(ids)
    steps = []
    pull = components._pulled_together
    monkeypatch.setattr(components, "_pulled_together", lambda links: steps.append(links) or pull(links))
    found = components.connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, 0) for i in ids}
    assert 1 <= len(steps) <= 12
    steps[-1].explain("cost")
    printed = capsys.readouterr().out
    assert "sizeInBytes=" in printed and "E+" not in printed  # a plain size, not a number of hundreds of digits
