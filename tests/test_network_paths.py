"""Brokers, routes, money circles, cores, reach and patterns against plain versions on small graphs."""

import datetime
import heapq
import itertools
import random
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pytest

from netstats.operators import circles
from netstats.operators.circles import money_circles
from netstats.operators.iterate import materialize
from netstats.operators.patterns import PATTERNS, three_vertex_patterns
from netstats.operators.routes import shortest_routes
from tests.graphs import pad, plain_graph


def random_edges(seed, n, m):
    rng = random.Random(seed)
    # Low numbers are drawn more often, which makes hubs.
    def pick():
        return int(n * rng.random() ** 2) + 1

    return sorted({(a, b) for a, b in ((pick(), pick()) for _ in range(m)) if a != b})


def distances(edges, source):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    found, queue = {source: 0}, deque([source])
    while queue:
        v = queue.popleft()
        for w in out[v]:
            if w not in found:
                found[w] = found[v] + 1
                queue.append(w)
    return found


def plain_betweenness(n, edges):
    """By listing every shortest path."""
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    score = Counter()
    for s in range(1, n + 1):
        near = distances(edges, s)
        paths = {s: [[]]}
        for v in sorted(near, key=near.get):
            for w in out[v]:
                if near[w] == near[v] + 1:
                    paths.setdefault(w, []).extend([*p, v] for p in paths[v])
        for t in near:
            for path in paths[t]:
                score.update({v: 1 / len(paths[t]) for v in path if v != s})
    return {pad(v): pytest.approx(score[v]) for v in range(1, n + 1)}


@pytest.mark.parametrize("seed", [5, 6])
def test_routes_equal_dijkstra(spark, seed):
    rng = random.Random(seed)
    edges = {(pad(a), pad(b)): 1 / rng.choice([1, 2, 5, 50, 1000]) for a, b in random_edges(seed, 40, 130)}
    source = pad(3)
    best, queue = {}, [(0.0, source)]
    while queue:
        d, v = heapq.heappop(queue)
        if v not in best:
            best[v] = d
            for (a, b), length in edges.items():
                if a == v:
                    heapq.heappush(queue, (d + length, b))
    table = spark.createDataFrame([(a, b, x) for (a, b), x in edges.items()], "src string, dst string, length double")
    found = {r.id: r for r in shortest_routes(table, source).collect()}
    assert {i: r.distance for i, r in found.items()} == {v: pytest.approx(d) for v, d in best.items() if v != source}
    for r in found.values():
        before = 0.0 if r.previous_id == source else found[r.previous_id].distance
        assert r.distance == before + edges[r.previous_id, r.id]
    assert shortest_routes(table, "nobody").collect() == shortest_routes(table, None).collect() == []


def plain_circles(gifts, max_people):
    result = set()

    def go(path):
        for gift in gifts:
            if gift[3] is None or gift[1] == gift[2] or gift[1] != path[-1][2] or gift[3] < path[-1][3]:
                continue
            people = [g[1] for g in path] + [gift[1]]
            if len(set(people)) < len(people):
                continue
            circle = [*path, gift]
            if gift[2] == path[0][1] and len(circle) >= 3:
                ids = tuple(g[0] for g in circle)
                if circle[0][3] < gift[3] or ids[0] == min(ids):
                    result.add((ids, tuple(people), len(ids), circle[0][3], gift[3], min(g[4] for g in circle)))
            if len(circle) < max_people:
                go(circle)

    for gift in gifts:
        if gift[3] is not None and gift[1] != gift[2]:
            go([gift])
    return result


@pytest.mark.parametrize("max_people", [3, 4, 5])
def test_money_circles(spark, max_people):
    rng = random.Random(9)
    gifts = [(i, str(rng.randint(1, 7)), str(rng.randint(1, 7)),
              None if i % 20 == 0 else datetime.date(2016, 9, rng.choice([1, 1, 1, 2, 3, 4])),
              Decimal(rng.randint(1, 500))) for i in range(60)]
    gifts += [(100 + i, "committee", str(i % 7 + 1), datetime.date(2016, 9, 1), Decimal(5)) for i in range(30)]
    table = spark.createDataFrame(gifts, "entry_id long, donor_id string, recipient_id string, "
                                         "donation_date date, amount decimal(18,2)")
    expected = plain_circles(gifts, max_people)
    assert len({c[2] for c in expected}) == max_people - 2
    found = [(tuple(r[0]), tuple(r[1]), *r[2:]) for r in money_circles(table, max_people).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert money_circles(table.limit(0), max_people).collect() == []


def test_money_circles_do_not_multiply_the_gifts_of_busy_people(spark, monkeypatch):
    day = datetime.date(2016, 9, 1)
    gifts = [(i, *((f"p{i // 2}", "hub") if i % 2 else ("hub", f"p{i // 2}")), day, Decimal(5)) for i in range(400)]
    gifts += [(400, "p0", "p1", day, Decimal(5))]
    table = spark.createDataFrame(gifts, "entry_id long, donor_id string, recipient_id string, "
                                         "donation_date date, amount decimal(18,2)")
    sizes = []

    def counted(df):
        saved = materialize(df)
        sizes.append(saved.count())
        return saved

    monkeypatch.setattr(circles, "materialize", counted)
    assert [r.people for r in money_circles(table).collect()] == [["hub", "p0", "p1"]]
    assert max(sizes) <= len(gifts)  # the hub's gifts in, each followed by one out, would be 40,000 paths


def plain_pattern(edges, triple):
    """The pattern's name from its links, the letters by which way its one-way links run."""
    pairs = list(itertools.combinations(triple, 2))
    mutual = [p for p in pairs if p in edges and p[::-1] in edges]
    single = [p if p in edges else p[::-1] for p in pairs if (p in edges) != (p[::-1] in edges)]
    name = f"{len(mutual)}{len(single)}{3 - len(mutual) - len(single)}"
    starts, ends = Counter(s for s, _ in single), Counter(d for _, d in single)
    if name in ("021", "120"):
        return name + ("D" if 2 in starts.values() else "U" if 2 in ends.values() else "C")
    if name == "030":
        return name + ("C" if len(starts) == 3 else "T")
    if name == "111":
        return name + ("D" if single[0][1] in mutual[0] else "U")
    return name


def test_patterns_of_three(spark):
    edges = random_edges(8, 16, 110) + [(20, 21), (21, 20), (21, 22), (23, 24)]
    g = plain_graph(spark, 26, edges)
    expected = Counter(plain_pattern(set(edges), t) for t in itertools.combinations(range(1, 27), 3))
    assert set(expected) == set(PATTERNS)
    found = {r.pattern: int(r.n_triples) for r in three_vertex_patterns(g).collect()}
    assert found == expected
    for n in range(3):
        assert {r.n_triples for r in three_vertex_patterns(plain_graph(spark, n, [])).collect()} == {0}
