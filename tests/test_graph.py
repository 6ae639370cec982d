"""Connected components: long chains in any order, hubs, and single vertices."""

from __future__ import annotations

import random

import pytest

from rillflow.operators.graph import components_of_links, connected_components


@pytest.mark.parametrize("order", ["rising", "falling", "random"])
def test_long_chain_is_one_component(spark, order):
    names = [f"n{i:04d}" for i in range(300)]
    if order == "falling":
        names.reverse()
    elif order == "random":
        random.Random(3).shuffle(names)
    rows = [(name, f"p{i + k}") for i, name in enumerate(names) for k in (0, 1)]
    found = connected_components(spark.createDataFrame(rows, "name string, node string"), "name", "node").collect()
    assert len(found) == 300
    assert {r.label for r in found} == {"n0000"}


def test_hub_ring_and_single_vertices(spark):
    rows = [(f"a{i}", "hub") for i in range(200)] + [("b1", "x"), ("b2", "x"), ("c", "y"), ("b1", "x")]
    found = {r.name: r.label for r in connected_components(spark.createDataFrame(rows, "name string, node string"), "name", "node").collect()}
    assert {found[f"a{i}"] for i in range(200)} == {"a0"}
    assert (found["b1"], found["b2"], found["c"]) == ("b1", "b1", "c")


def test_links_of_random_graph(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    parent = list(range(400))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    found = {r.vertex: r.label for r in components_of_links(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {x: root(x) for a, b in links if a != b for x in (a, b)}


def test_no_links(spark):
    assert components_of_links(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
