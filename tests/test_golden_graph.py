"""Every graph operator on one small graph whose statistics were worked out by hand."""

import hashlib
from decimal import Decimal

import pytest

from netstats.operators import community, components, degree
from tests.graphs import golden_graph, pad


@pytest.fixture(scope="module")
def g(spark):
    return golden_graph(spark)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning(g):
    ids = sorted(r.id for r in g.vertices.collect())
    assert ids == [pad(i) for i in range(1, 10)]
    edges = {(r.src, r.dst): str(r.amount) for r in g.edges.collect()}
    assert len(edges) == 9
    assert edges[(pad(1), pad(2))] == "150.50"
    assert (pad(9), pad(10)) not in edges and (pad(4), pad(4)) not in edges
    names = as_map(g.vertices, "id", "party")
    assert names[pad(8)] is None and names[pad(1)] == "PA"


def test_size_and_degree(g):
    size = degree.graph_size(g).collect()[0]
    assert (size.n_vertices, size.n_edges) == (9, 9)
    assert degree.average_degree(g).collect()[0].avg_degree == pytest.approx(16 / 9)
    deg = {r.id: (r.in_degree, r.out_degree) for r in degree.degrees(g).collect()}
    assert deg[pad(1)] == (3, 1) and deg[pad(7)] == (0, 0) and deg[pad(9)] == (2, 0)
    nb = {r.id: (list(r.neighbors), r.n_neighbors) for r in degree.neighbors(g).collect()}
    assert nb[pad(1)] == ([pad(2), pad(3), pad(8)], 3)
    assert nb[pad(7)] == ([], 0)
    adj = {r.id: (list(r.in_neighbors), list(r.out_neighbors))
           for r in degree.adjacency(g).collect()}
    assert adj[pad(1)] == ([pad(2), pad(3), pad(8)], [pad(2)])


def test_components(g):
    wcc = as_map(components.weak_components(g), "id", "component")
    assert {v for v in wcc.values()} == {pad(1), pad(5), pad(7)}
    assert wcc[pad(9)] == pad(1) and wcc[pad(6)] == pad(5)
    scc = as_map(components.strong_components(g), "id", "component")
    assert scc == {pad(1): pad(1), pad(2): pad(1), pad(3): pad(1), pad(4): pad(4),
                   pad(5): pad(5), pad(6): pad(6), pad(7): pad(7), pad(8): pad(8),
                   pad(9): pad(9)}
    big = components.largest_component(g, components.weak_components(g)).collect()[0]
    assert (big.component, big.size) == (pad(1), 6)
    assert big.pct == pytest.approx(66.666667, abs=1e-6)
    strong = components.largest_component(g, components.strong_components(g)).collect()[0]
    assert (strong.component, strong.size) == (pad(1), 3)


def test_label_propagation(g):
    labeled = community.label_propagation(g, 20)
    labels = as_map(labeled, "id", "label")
    assert labels == {pad(1): pad(1), pad(2): pad(1), pad(3): pad(1), pad(4): pad(1),
                      pad(5): pad(5), pad(6): pad(6), pad(7): pad(7), pad(8): pad(1),
                      pad(9): pad(1)}
    members = community.community_members(labeled).collect()
    assert [(r.label, list(r.members)) for r in members] == [(pad(1), ["PA", "PA", "PB", "PB"])]
    major = community.community_majority(labeled).collect()
    assert [(r.label, r.party, r.occurrences, r.size) for r in major] == \
        [(pad(1), "PA", 2, 4)]
