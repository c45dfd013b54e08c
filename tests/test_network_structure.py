"""Influence, hub removal, grouping fit and random networks against plain versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from netstats.operators.community import grouping_fit
from netstats.operators.influence import influence
from netstats.operators.resilience import hub_removal
from tests.graphs import pad, plain_graph


def test_influence_solves_its_equation(spark):
    # A chain into a circle, a mutual pair and a vertex that passes nothing on.
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (6, 7), (7, 6), (1, 5)]
    out = Counter(s for s, _ in edges)
    n = 7
    want = {v: 1 / n for v in range(1, n + 1)}
    for _ in range(400):
        kept = sum(want[v] for v in want if not out[v])
        want = {v: (0.15 + 0.85 * kept) / n + 0.85 * sum(want[s] / out[s] for s, d in edges if d == v)
                for v in want}
    got = {r.id: r.influence for r in influence(plain_graph(spark, n, edges).edges).collect()}
    assert got == {pad(v): pytest.approx(x, rel=1e-6) for v, x in want.items()}


def test_influence_of_no_edges_is_empty(spark):
    assert influence(plain_graph(spark, 2, []).edges).count() == 0


def test_hub_removal(spark):
    # Two stars joined at their centres 1 (4 neighbours) and 6 (3), and an isolated vertex.
    g = plain_graph(spark, 9, [(1, 2), (3, 1), (1, 4), (1, 6), (6, 7), (8, 6)])
    got = [tuple(r) for r in hub_removal(g, (0, 1, 2, 9, 10)).orderBy("removed").collect()]
    assert got == [(0, 3, 7, pytest.approx(700 / 9)), (1, 6, 3, pytest.approx(300 / 9)),
                   (2, 7, 1, pytest.approx(100 / 9)), (9, 0, 0, 0.0)]
    assert [tuple(r) for r in hub_removal(plain_graph(spark, 0, [])).collect()] == [(0, 0, 0, None)]


def test_grouping_fit(spark):
    g = plain_graph(spark, 5, [(1, 2), (2, 1), (2, 3), (3, 4), (4, 5)])
    members = spark.createDataFrame([(pad(1), "a", "x"), (pad(2), "a", "y"), (pad(3), "b", "y"),
                                     (pad(4), "b", "x")], "id string, label string, party string")
    groupings = {"community": "label", "party": "party"}
    got = {r[0]: tuple(r)[1:] for r in grouping_fit(members, g.edges, groupings).collect()}
    # Four edges between members. Communities: out 3 and 1, in 2 and 2. Parties: out 2 and 2, in 2 and 2.
    assert got == {"community": (2, 0.75, pytest.approx(0.75 - 8 / 16)),
                   "party": (2, 0.25, pytest.approx(0.25 - 8 / 16))}
    empty = grouping_fit(members.limit(0), g.edges, groupings).collect()
    assert sorted(tuple(r) for r in empty) == [("community", 0, None, None), ("party", 0, None, None)]


def _networks(df):
    rows = df.groupBy("network").agg(F.array_sort(F.collect_list(F.struct("src", "dst"))).alias("e"))
    return [tuple((int(s), int(d)) for s, d in r.e) for r in rows.collect()]
