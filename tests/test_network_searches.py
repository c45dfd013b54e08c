"""Searches of a network leave out what cannot change their results."""

from __future__ import annotations

from graphs import pad, plain_graph

from netstats.operators import community, components, influence, routes
from netstats.operators.iterate import RoundStore, materialize, materialize_counting


def count_rounds(monkeypatch):
    rounds, save = [], RoundStore.save
    monkeypatch.setattr(RoundStore, "save", lambda self, df, index, *a: rounds.append(index) or save(self, df, index, *a))
    return rounds


def test_routes_leave_out_edges_of_givers_that_nobody_leads_to(spark, monkeypatch):
    read = []
    monkeypatch.setattr(routes, "materialize", lambda df: read.append(materialize(df)) or read[-1])
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0)] + [(f"x{i}", "b", 1.0) for i in range(20)]
    table = spark.createDataFrame(edges, "src string, dst string, length double")
    found = {r.id: (r.distance, r.previous_id) for r in routes.shortest_routes(table, "a").collect()}
    assert found == {"b": (1.0, "a"), "c": (2.0, "b")}
    assert read[0].count() == 2


def test_weak_components_keep_only_links_between_groups(spark, monkeypatch):
    left = []

    def counted(*args):
        found = materialize_counting(*args)
        left.append(found[1])
        return found

    monkeypatch.setattr(components, "materialize_counting", counted)
    g = plain_graph(spark, 70, [(i, i + 1) for i in range(1, 64)] + [(66, 65), (66, 67)])
    found = {r.id: r.component for r in components.weak_components(g).collect()}
    assert found == {pad(i): pad(1 if i <= 64 else 65 if i <= 67 else i) for i in range(1, 71)}
    assert left[0] < 32 and left[-1] == 0


def test_several_rounds_of_votes_are_written_as_one(spark, monkeypatch):
    g = plain_graph(spark, 3, [(1, 2)])  # these two swap labels for ever, and 3 gets no vote
    rounds = count_rounds(monkeypatch)
    found = {r.id: r.label for r in community.label_propagation(g, 7).collect()}
    assert found == {pad(1): pad(2), pad(2): pad(1), pad(3): pad(3)}
    assert [i for i in rounds if i] == [5, 7]


def test_influence_goes_round_between_numbers(spark, monkeypatch):
    read = []
    monkeypatch.setattr(influence, "materialize", lambda df: read.append(dict(df.dtypes)) or materialize(df))
    table = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    found = {r.id: r.influence for r in influence.influence(table).collect()}
    assert abs(sum(found.values()) - 1) < 1e-9 and found["a"] > found["b"] > found["c"]
    assert len(read) > 1 and all("string" not in columns.values() for columns in read[1:])
