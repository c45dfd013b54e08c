"""Communities by synchronous label propagation, and their party profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph
from netstats.operators.iterate import RoundStore
from netstats.operators.numbering import Numbered, number_graph, numbers_beside


STEPS = 5  # rounds of voting whose labels are written together


def label_propagation(g: Graph, max_iter: int = 20, store: RoundStore | None = None,
                      numbered: Numbered | None = None) -> DataFrame:
    """Vertex columns plus ``label``.

    Every vertex starts with its own id. In each synchronous round every edge
    (s, d) sends s's label to d and d's label to s, so a reciprocal neighbour
    votes twice and a vertex never votes for itself. A vertex with votes takes
    the most frequent label, ties to the smallest; one without keeps its own.
    Exactly ``max_iter`` rounds run, fewer only when a round changes nothing.
    Several rounds are written as one, so the edges are sent once for all of
    them, and each vote is sent once: straight to the vertex that counts it.
    """
    numbered = numbered or number_graph(g, numbers_beside(store))
    store = store or RoundStore()
    # Every directed edge sends one vote each way: list both directions once.
    ways = F.explode(F.array(F.struct(F.col("src").alias("voter"), F.col("dst").alias("id")),
                             F.struct(F.col("dst").alias("voter"), F.col("src").alias("id"))))
    votes_to = numbered.edges.select(ways.alias("w")).select("w.*")

    def vote(labels: DataFrame) -> DataFrame:
        tally = (votes_to.join(labels.select(F.col("id").alias("voter"), "label"), "voter")
                 .select("id", "label").repartition("id")
                 .groupBy("id", "label").agg(F.count(F.lit(1)).alias("votes")))
        return (tally.groupBy("id").agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("label"))).alias("b"))
                .select("id", F.col("b.label").alias("label")))

    # Whoever has an edge gets votes in every round, and the others never do.
    index, labels = store.resume(g.vertices.sparkSession) or (
        0, numbered.vertices().withColumn("label", F.col("id")))
    changed = 1
    while changed and index < max_iter:
        steps = min(STEPS, max_iter - index)
        index += steps
        for _ in range(steps - 1):
            labels = vote(labels)
        nxt = vote(labels).join(labels.withColumnRenamed("label", "old"), "id")
        labels, changed = store.save(nxt, index, F.col("label") != F.col("old"), ["id", "label"])
    labels = (numbered.vertices().join(labels, "id", "left")
              .select("id", F.coalesce("label", "id").alias("label")))
    return g.vertices.join(numbered.named(labels, "label"), [*g.k, "id"])


def community_members(labeled: DataFrame, attr: str = "party",
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """``(keys..., label, members)``: ascending attribute values of each community's
    members with a non-NULL attribute, for communities with more than one of them."""
    k = list(keys)
    return (labeled.where(F.col(attr).isNotNull())
            .groupBy(*k, "label").agg(F.array_sort(F.collect_list(attr)).alias("members"))
            .where(F.size("members") > 1))


def community_majority(labeled: DataFrame, attr: str = "party",
                       keys: tuple[str, ...] = ()) -> DataFrame:
    """``(keys..., label, party, occurrences, size)`` for the communities of
    ``community_members``: the most frequent value (ties to the smallest), its
    count and the number of members with a value. Built from counts, not lists."""
    k = list(keys)
    counts = (labeled.where(F.col(attr).isNotNull())
              .groupBy(*k, "label", attr).agg(F.count(F.lit(1)).alias("c")))
    top = counts.groupBy(*k, "label").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col(attr).alias("v"))).alias("b"),
        F.sum("c").alias("size"))
    return (top.where(F.col("size") > 1)
            .select(*k, "label", F.col("b.v").alias(attr),
                    (-F.col("b.neg")).cast("bigint").alias("occurrences"),
                    F.col("size").cast("bigint").alias("size")))


def grouping_fit(members: DataFrame, edges: DataFrame, groupings: dict[str, str]) -> DataFrame:
    """``(grouping, n_groups, coverage, modularity)``: how well groups of vertices divide the edges.

    ``groupings`` names columns of ``members (id, ...)``. ``coverage`` is the
    share of edges inside groups; ``modularity`` takes off the share expected from
    the groups' numbers of outgoing and incoming edges. Only edges between
    members count.
    """
    def pairs(end: str) -> DataFrame:
        return members.select(F.col("id").alias(end), F.struct(*groupings.values()).alias(f"of_{end}"))

    linked = edges.select("src", "dst").join(pairs("src"), "src").join(pairs("dst"), "dst")
    none, one = F.lit(0), F.lit(1)

    def row(name: str, group, inside, out, into):
        return F.struct(F.lit(name).alias("grouping"), group.alias("g"), inside.alias("inside"),
                        out.alias("out"), into.alias("into"))

    ends = F.array(*[x for name, c in groupings.items() for x in (
        row(name, F.col("of_src")[c], (F.col("of_src")[c] == F.col("of_dst")[c]).cast("int"), one, none),
        row(name, F.col("of_dst")[c], none, none, one))])
    present = F.array(*[row(name, F.col(c), none, none, none) for name, c in groupings.items()])
    groups = (linked.select(F.inline(ends)).unionByName(members.select(F.inline(present)))
              .groupBy("grouping", "g").agg(*[F.sum(c).alias(c) for c in ("inside", "out", "into")]))
    m = F.sum("out").cast("double")
    expected = F.sum(F.col("out").cast("double") * F.col("into"))
    fit = groups.groupBy("grouping").agg(
        F.count(F.lit(1)).alias("n_groups"), F.try_divide(F.sum("inside"), m).alias("coverage"),
        (F.try_divide(F.sum("inside"), m) - F.try_divide(expected, m * m)).alias("modularity"))
    names = members.sparkSession.createDataFrame([(name,) for name in groupings], "grouping string")
    return names.join(fit, "grouping", "left").na.fill(0, ["n_groups"])
