"""Small graphs whose statistics are known by hand, including undefined ones."""

import pytest

from netstats.operators import community, components
from netstats.operators.iterate import RoundStore
from tests.graphs import pad, plain_graph

CHAIN = [(i, i + 1) for i in range(1, 24)] + [(i + 1, i) for i in range(1, 24, 2)]

# (vertices, edges, avg_degree, avg_clustering, avg_path_length, assortativity,
#  largest weak size, largest strong size)
CASES = {
    "two isolated": (2, [], 0.0, None, None, None, 1, 1),
    "one edge": (2, [(1, 2)], 1.0, None, 1.0, None, 2, 1),
    "cycle": (3, [(1, 2), (2, 3), (3, 1)], 2.0, 0.5, 1.5, None, 3, 3),
    "complete": (3, [(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)], 2.0, 1.0, 1.0, None, 3, 3),
    "path": (4, [(1, 2), (2, 3), (3, 4)], 1.5, 0.0, 1.666667, None, 4, 1),
    "star": (4, [(2, 1), (3, 1), (4, 1)], 1.5, 0.0, 1.0, None, 4, 1),
    "chain": (24, CHAIN, 1.916667, 0.0, 8.027778, -0.060606, 24, 2),
}


def approx(value):
    return None if value is None else pytest.approx(value, abs=1e-6)


def test_chain_has_twelve_strong_components(spark):
    g = plain_graph(spark, 24, CHAIN)
    comps = components.strong_components(g)
    assert comps.select("component").distinct().count() == 12
    assert comps.count() == 24


@pytest.mark.parametrize("name,expected", [
    ("pair", [1, 2]), ("path", [1, 2, 1, 2]), ("star", [1, 2, 2, 2])])
def test_label_oscillation(spark, name, expected):
    n, edges = {"pair": (2, [(1, 2)]), "path": (4, [(1, 2), (2, 3), (3, 4)]),
                "star": (4, [(2, 1), (3, 1), (4, 1)])}[name]
    labels = community.label_propagation(plain_graph(spark, n, edges), 20)
    got = {r.id: r.label for r in labels.collect()}
    assert [got[pad(i)] for i in range(1, n + 1)] == [pad(x) for x in expected]


def test_components_of_a_deep_network_take_few_rounds(spark, monkeypatch):
    # Twelve pairs that give to each other, each also giving to the next pair.
    pairs = [(2 * i + 1, 2 * i + 2) for i in range(12)]
    edges = [e for a, b in pairs for e in ((a, b), (b, a))] + [(b, b + 1) for _, b in pairs[:-1]]
    g = plain_graph(spark, 24, edges)
    rounds, save = [], RoundStore.save
    monkeypatch.setattr(RoundStore, "save", lambda self, *a, **kw: rounds.append(1) or save(self, *a, **kw))
    found = {r["id"]: r["component"] for r in components.strong_components(g).collect()}
    assert found == {pad(v): pad(a) for a, b in pairs for v in (a, b)}
    assert len(rounds) <= 10
