"""Influence of vertices by the support that reaches them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph
from netstats.operators.iterate import RoundStore, materialize
from netstats.operators.numbering import number_graph

SETTLED = 1e-8  # relative change in a written round below which a value counts as settled
STEPS = 8  # steps of the iteration in one written round


def influence(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(id, influence)`` for every end of ``edges (src, dst)``; the values sum to 1.

    A vertex passes its influence on in equal parts along its edges, and what
    vertices without outgoing edges hold goes to all alike. That makes the
    influence proportional to x(v) = 1 + damping * sum of x(u) / out(u), which is
    iterated here from below and scaled at the end. Only vertices that receive
    something change, so the loop leaves all others out.
    """
    edges = materialize(edges.select("src", "dst"))
    numbered = number_graph(Graph(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), edges))
    pairs = numbered.edges
    share = pairs.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share"))
    arcs = materialize(pairs.join(share, "src"))
    receivers = arcs.select(F.col("dst").alias("src")).distinct()
    moving = materialize(arcs.join(receivers, "src", "left_semi"))
    steady = (arcs.join(receivers, "src", "left_anti")
              .select(F.col("dst").alias("id"), "share")
              .unionByName(receivers.select(F.col("src").alias("id"), F.lit(1.0).alias("share"))))
    base = materialize(steady.groupBy("id").agg(F.sum("share").alias("base")))

    def step(state: DataFrame) -> DataFrame:
        sent = (moving.join(state.select(F.col("id").alias("src"), "x"), "src")
                .select(F.col("dst").alias("id"), (F.col("share") * F.col("x")).alias("x")))
        return sent.unionByName(base.withColumnRenamed("base", "x")).groupBy("id").agg(F.sum("x").alias("x"))

    state, store, index, changed = base.withColumnRenamed("base", "x"), RoundStore(), 0, 1
    while changed:
        index += 1
        later = state
        for _ in range(STEPS):
            later = step(later)
        both = later.join(state.withColumnRenamed("x", "old"), "id")
        state, changed = store.save(both, index, F.col("x") - F.col("old") > SETTLED * F.col("x"),
                                    ["id", "x"])
    givers = (arcs.select(F.col("src").alias("id")).distinct()
              .join(receivers.withColumnRenamed("src", "id"), "id", "left_anti"))
    values = state.unionByName(givers.withColumn("x", F.lit(1.0)))
    total = values.agg(F.sum("x").alias("total"))
    return numbered.named(values.crossJoin(total).select("id", (F.col("x") / F.col("total")).alias("influence")))
