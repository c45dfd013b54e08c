"""What is left of a network when its best-connected vertices are taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netstats.operators.components import weak_components
from netstats.operators.degree import neighbor_counts
from netstats.operators.graph import Graph
from netstats.operators.iterate import materialize
from netstats.operators.numbering import number_graph

REMOVALS = (0, 1, 10, 100, 1000)


def hub_removal(g: Graph, removals: tuple[int, ...] = REMOVALS) -> DataFrame:
    """``(removed, n_components, largest_size, largest_pct)`` per number of removed vertices.

    Vertices go in descending order of their number of neighbours, ties by id.
    The reduced networks become one keyed graph, so all are searched at once. It
    repeats most vertices and edges, so short numbers, in the order of ids, replace ids first.
    """
    g = number_graph(g).graph()
    spark = g.vertices.sparkSession
    n = g.vertices.count()
    levels = [r for r in removals if r <= n]
    first = neighbor_counts(g).orderBy(F.desc("n_neighbors"), "id").limit(max(removals))
    place = F.row_number().over(Window.orderBy(F.desc("n_neighbors"), "id"))
    hubs = materialize(first.select("id", place.alias("place")))

    def remaining(place):
        # The networks that still hold what the removal number ``place`` takes out.
        all_levels = F.array(*[F.lit(r).cast("bigint") for r in levels])
        return F.explode(F.filter(all_levels, lambda r: place.isNull() | (r < place))).alias("removed")

    vertices = g.ids().join(hubs, "id", "left").select(remaining(F.col("place")), "id")
    edges = (g.edges.select("src", "dst")
             .join(hubs.select(F.col("id").alias("src"), F.col("place").alias("p")), "src", "left")
             .join(hubs.select(F.col("id").alias("dst"), F.col("place").alias("q")), "dst", "left")
             .select(remaining(F.least("p", "q")), "src", "dst"))
    reduced = Graph(materialize(vertices), materialize(edges), ("removed",))
    sizes = (weak_components(reduced).groupBy("removed", "component").agg(F.count(F.lit(1)).alias("size"))
             .groupBy("removed").agg(F.count(F.lit(1)).alias("n_components"),
                                     F.max("size").alias("largest_size")))
    largest = F.coalesce("largest_size", F.lit(0)).cast("bigint")
    return (spark.createDataFrame([(r,) for r in levels], "removed bigint").join(sizes, "removed", "left")
            .select("removed", F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
                    largest.alias("largest_size"),
                    F.try_divide(100.0 * largest, F.lit(float(n))).alias("largest_pct")))
