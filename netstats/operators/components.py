"""Weakly and strongly connected components.

Both work on vertex numbers instead of ids. Weak components merge groups of
linked vertices and keep only the links between groups. Strong components spread
the smallest label along the links until nothing changes (``spread_min``). Each
round's state is written out (``RoundStore``) so lineage never grows across
rounds, and holds several steps, since most of these networks are searched in a
few dozen steps that are each far shorter than a job. ``propagate_min`` does the same for
links between any ids, with pointer jumping: after every vertex takes the
smallest label among itself and its neighbours, it also takes the label of the
vertex its label names. That halves long chains each round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph
from netstats.operators.iterate import RoundStore, materialize, materialize_counting
from netstats.operators.numbering import Numbered, number_graph, numbers_beside


def propagate_min(ids: DataFrame, links: DataFrame, keys: list[str],
                  store: RoundStore | None = None, same: str | None = None) -> DataFrame:
    """Fixpoint of label(v) = min(label(v), label(u) for links u → v), with pointer jumping.

    ``ids`` holds ``(keys..., id)`` and optionally a class column ``same``;
    ``links`` holds ``(keys..., src, dst)``. A label moves along a link only
    between vertices of the same class when ``same`` is given. Returns
    ``(keys..., id, label)``; every label is the smallest id that reaches the
    vertex (within its class). Each round is one job: the number of changed
    labels is counted while the round is written.
    """
    store = store or RoundStore()
    spark = ids.sparkSession
    k = list(keys)
    extra = [same] if same else []
    cols = [*k, "id", *extra, "label"]
    link_cols = [*k, "src", "dst"]
    if same:
        cls = ids.select(*k, "id", same)
        links = (links.join(cls.withColumnRenamed("id", "src").withColumnRenamed(same, "cs"),
                            [*k, "src"])
                 .join(cls.withColumnRenamed("id", "dst").withColumnRenamed(same, "cd"),
                       [*k, "dst"])
                 .where(F.col("cs") == F.col("cd")).select(*link_cols))
    links = materialize(links.select(*link_cols))
    resumed = store.resume(spark)
    if resumed:
        index, state = resumed
    else:
        index, state = 0, ids.select(*k, "id", *extra, F.col("id").alias("label"))
    while True:
        index += 1
        incoming = (links.join(state.select(*k, F.col("id").alias("src"),
                                            F.col("label").alias("l_src")), [*k, "src"])
                    .groupBy(*k, F.col("dst").alias("id")).agg(F.min("l_src").alias("l_in")))
        stepped = (state.join(incoming, [*k, "id"], "left")
                   .select(*k, "id", *extra, F.col("label").alias("old"),
                           F.least("label", F.coalesce("l_in", "label")).alias("step")))
        # Pointer jump through the previous round's labels: the vertex named
        # by the new label reaches this one, so its label does too.
        previous = state.select(*k, F.col("id").alias("step"), F.col("label").alias("l_step"))
        jumped = (stepped.join(previous, [*k, "step"], "left")
                  .select(*k, "id", *extra, "old",
                          F.least("step", F.coalesce("l_step", "step")).alias("label")))
        state, changed = store.save(jumped, index, F.col("label") != F.col("old"), cols)
        if changed == 0:
            return state.select(*k, "id", "label")


FORWARD, BACKWARD = 1, 2
STEPS = 6  # steps of a search in one written round


def spread_min(arcs: DataFrame, state: DataFrame, ways: dict[str, int],
               store: RoundStore | None = None) -> DataFrame:
    """Fixpoint in which every label is the smallest one that reaches its vertex.

    ``arcs (src, dst, way)`` carry the labels of ``state (id, ...)`` whose bits
    in ``ways`` they share. A written round holds several steps, so the arcs are
    sent once for all of them and a step only sends labels.
    """
    store = store or RoundStore()
    labels = list(ways)
    own = state.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0).alias("way"))
    arcs = materialize(arcs.select("src", "dst", "way").unionByName(own))
    index, state = store.resume(arcs.sparkSession) or (0, state)
    # The expressions of a step, which are many, are put together once.
    sent = ["dst AS id", "way", *[f"IF(way = 0 OR way & {way} <> 0, {label}, NULL) AS {label}"
                                  for label, way in ways.items()]]
    smallest = [F.expr(f"min({label}) AS {label}") for label in labels]
    before = [F.expr(f"max(IF(way = 0, {label}, NULL)) AS old_{label}") for label in labels]
    moved = F.expr(" OR ".join(f"{label} < old_{label}" for label in labels))
    changed = 1
    while changed:
        index += 1
        later = state
        for step in range(STEPS):
            later = (arcs.join(later.withColumnRenamed("id", "src"), "src").selectExpr(*sent)
                     .groupBy("id").agg(*smallest, *(before if step == STEPS - 1 else [])))
        state, changed = store.save(later, index, moved, ["id", *labels])
    return state


HOPS = 3  # how far groups look for the one that they join


def weak_components(g: Graph, store: RoundStore | None = None, numbered: Numbered | None = None) -> DataFrame:
    """``(keys..., id, component)``: component named by its smallest member id.

    Every vertex starts as a group of its own. In each round groups join the first
    one within ``HOPS`` links, in a new random order, and only links between
    different groups stay. So the links soon become few, and later rounds cost little.
    """
    numbered = numbered or number_graph(g, numbers_beside(store))
    store = store or RoundStore()
    spark, members = g.vertices.sparkSession, numbered.vertices()
    links = numbered.edges.select("src", "dst")
    resumed = store.resume(spark)
    index, groups = resumed or (0, members.withColumn("component", F.col("id")))
    if resumed:
        links = _between(links, groups.withColumnRenamed("component", "to"))
    left = 1
    while left:
        index += 1
        # The hash of a single number is different for each number, so it is a new name for a group.
        name = {c: F.xxhash64(F.lit(index), c).alias(c) for c in ("src", "dst", "component")}
        links = links.select(name["src"], name["dst"])
        ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
                                 F.struct("src", F.col("src").alias("dst")),
                                 F.struct(F.col("dst").alias("src"), F.col("dst").alias("dst"))))
        ways = links.select(ways.alias("w")).select("w.*").distinct()
        joined = ways.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("to"))
        for _ in range(HOPS - 1):
            joined = (ways.join(joined.withColumnRenamed("id", "src"), "src")
                      .groupBy(F.col("dst").alias("id")).agg(F.min("to").alias("to")))
        joined = materialize(joined)
        moved = (groups.select("id", name["component"])
                 .join(joined.withColumnRenamed("id", "component"), "component", "left")
                 .select("id", F.coalesce("to", "component").alias("component")))
        groups, _ = store.save(moved, index, F.lit(False), ["id", "component"])
        links, left = materialize_counting(_between(links, joined), F.lit(True))
    first = groups.groupBy("component").agg(F.min("id").alias("first"))
    return numbered.named(groups.join(first, "component").select("id", F.col("first").alias("component")),
                          "component")


def _between(links: DataFrame, joined: DataFrame) -> DataFrame:
    """The links that are left between different groups, once each, after ``joined (id, to)``."""
    src, dst = (joined.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")) for end in ("src", "dst"))
    return (links.join(src, "src").join(dst, "dst").where("src_to <> dst_to")
            .select(F.least("src_to", "dst_to").alias("src"), F.greatest("src_to", "dst_to").alias("dst"))
            .distinct())


ORDERS = 4  # random orders in which strong components look for their smallest member


def _among(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges with both ends in one group of ``groups (id, ...)``."""
    columns = [c for c in groups.columns if c != "id"]
    src, dst = (groups.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])
                for end in ("src", "dst"))
    same = reduce(Column.__and__, [F.col(f"src_{c}") == F.col(f"dst_{c}") for c in columns], F.lit(True))
    return edges.join(src, "src").join(dst, "dst").where(same).select("src", "dst")


def strong_components(g: Graph, store_folder: str | None = None, numbered: Numbered | None = None) -> DataFrame:
    """``(keys..., id, component)``: groups of mutually reachable vertices.

    Colouring method (Orzan, 2004), run to completion: trim vertices with no
    in- or out-link left (they are singletons), then mark every vertex with the
    first vertex that reaches it and the first that it reaches, in several
    random orders at once. Where both are the same vertex, all that share it
    form its component and leave. The others stay, with the edges between
    vertices whose marks are all alike, since no component has different ones.
    """
    numbered = numbered or number_graph(g, None if store_folder is None else f"{store_folder}/numbers")
    found: list[DataFrame] = []
    remaining, edges, left, outer = numbered.vertices(), numbered.edges.select("src", "dst"), 1, 0
    while left > 0:
        outer += 1
        # Trim: a vertex without an in-link or an out-link among the remaining
        # vertices lies on no cycle.
        ends = [edges.select(F.col(end).alias("id"), F.lit(i).alias("i"), F.lit(1 - i).alias("o"))
                for i, end in enumerate(("src", "dst"))]
        flagged = (remaining.select("id", F.lit(0).alias("i"), F.lit(0).alias("o"))
                   .unionByName(ends[0]).unionByName(ends[1])
                   .groupBy("id").agg((F.max("i") + F.max("o") == 2).alias("core")))
        flagged, n_core = materialize_counting(flagged, F.col("core"))
        found.append(flagged.where(~F.col("core")).select("id", F.col("id").alias("component")))
        if n_core == 0:
            break
        core = flagged.where(F.col("core")).select("id")
        edges = materialize(_among(edges, core))
        both = F.explode(F.array(
            F.struct("src", "dst", F.lit(FORWARD).alias("way")),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(BACKWARD).alias("way"))))
        # The hash of a single number is different for each number.
        places = {f"{way}{i}": F.xxhash64(F.lit(outer * ORDERS + i), "id")
                  for i in range(ORDERS) for way in ("from", "to")}
        marks = spread_min(edges.select(both.alias("a")).select("a.*"), core.withColumns(places),
                           {c: FORWARD if c.startswith("from") else BACKWARD for c in places},
                           None if store_folder is None else RoundStore(f"{store_folder}/outer={outer:04d}"))
        root = F.coalesce(*[F.when(F.col(f"from{i}") == F.col(f"to{i}"),
                                   F.struct(F.lit(i).alias("order"), F.col(f"to{i}").alias("first")))
                            for i in range(ORDERS)])
        marks, left = materialize_counting(marks.withColumn("root", root), F.col("root").isNull())
        settled = marks.where("root IS NOT NULL").select("id", "root")
        found.append(settled.join(settled.groupBy("root").agg(F.min("id").alias("component")), "root")
                     .select("id", "component"))
        open_marks = marks.where("root IS NULL").drop("root")
        remaining = open_marks.select("id")
        if left > 0:
            edges = materialize(_among(edges, open_marks))
    return numbered.named(reduce(DataFrame.unionByName, found), "component")


def largest_component(g: Graph, components: DataFrame) -> DataFrame:
    """``(keys..., component, size, pct)``: the biggest component, ties to the smallest id.

    An empty graph gives no row.
    """
    k = g.k
    sizes = components.groupBy(*k, "component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.groupBy(*k).agg(
        F.min(F.struct((-F.col("size")).alias("neg"), F.col("component"))).alias("b"),
        F.sum("size").alias("n"))
    return best.where("b.component IS NOT NULL").select(
        *k, F.col("b.component").alias("component"),
        (-F.col("b.neg")).alias("size"),
        (F.lit(100.0) * (-F.col("b.neg")) / F.col("n")).alias("pct"))


def component_size_distribution(g: Graph, weak: DataFrame, strong: DataFrame) -> DataFrame:
    """``(keys..., kind, size, n_components)`` for both kinds of component."""
    k = g.k

    def dist(comp: DataFrame, kind: str) -> DataFrame:
        sizes = comp.groupBy(*k, "component").agg(F.count(F.lit(1)).alias("size"))
        return sizes.groupBy(*k, "size").agg(F.count(F.lit(1)).alias("n_components")) \
            .select(*k, F.lit(kind).alias("kind"), "size", "n_components")

    return dist(weak, "weak").unionByName(dist(strong, "strong"))
