"""Size, neighbours and degrees of a clean graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph


def empty_ids():
    return F.array().cast("array<string>")


def per_key(g: Graph, df: DataFrame, *aggs) -> DataFrame:
    """Aggregate ``df`` per graph key; a single graph gets exactly one row."""
    return df.groupBy(*g.k).agg(*aggs)


def graph_size(g: Graph) -> DataFrame:
    """``(keys..., n_vertices, n_edges)``: vertex and directed edge counts."""
    counts = (g.vertices.select(*g.k, F.lit(1).alias("v"), F.lit(0).alias("e"))
              .unionByName(g.edges.select(*g.k, F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return per_key(g, counts, F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("n_vertices"),
                   F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("n_edges"))


def adjacency(g: Graph) -> DataFrame:
    """``(keys..., id, in_neighbors, out_neighbors)`` as ascending lists, empty when none.

    The lists are the requested output, so a hub's row is as long as its degree;
    no metric of the library builds these arrays.
    """
    k = g.k
    ins = g.edges.groupBy(*k, F.col("dst").alias("id")).agg(
        F.array_sort(F.collect_list("src")).alias("in_neighbors"))
    outs = g.edges.groupBy(*k, F.col("src").alias("id")).agg(
        F.array_sort(F.collect_list("dst")).alias("out_neighbors"))
    return (g.ids().join(ins, [*k, "id"], "left").join(outs, [*k, "id"], "left")
            .select(*k, "id", F.coalesce("in_neighbors", empty_ids()).alias("in_neighbors"),
                    F.coalesce("out_neighbors", empty_ids()).alias("out_neighbors")))


def undirected(g: Graph) -> DataFrame:
    """``(keys..., a, b, w)`` with a < b: each linked pair once, w = 1 or 2 directed edges."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return g.edges.groupBy(*g.k, lo.alias("a"), hi.alias("b")).agg(
        F.count(F.lit(1)).alias("w"))


def neighbor_pairs(g: Graph) -> DataFrame:
    """``(keys..., id, nbr)``: each undirected neighbour relation in both directions."""
    pairs = undirected(g)
    return (pairs.select(*g.k, F.col("a").alias("id"), F.col("b").alias("nbr"))
            .unionByName(pairs.select(*g.k, F.col("b").alias("id"), F.col("a").alias("nbr"))))


def neighbor_counts(g: Graph) -> DataFrame:
    """``(keys..., id, n_neighbors)`` for every vertex, 0 when isolated."""
    k = g.k
    rows = (neighbor_pairs(g).select(*k, "id", F.lit(1).alias("c"))
            .unionByName(g.ids().select(*k, "id", F.lit(0).alias("c"))))
    return rows.groupBy(*k, "id").agg(F.sum("c").cast("bigint").alias("n_neighbors"))


def neighbors(g: Graph) -> DataFrame:
    """``(keys..., id, neighbors, n_neighbors)``: undirected neighbour list and its size."""
    k = g.k
    lists = neighbor_pairs(g).groupBy(*k, "id").agg(
        F.array_sort(F.collect_list("nbr")).alias("neighbors"))
    return (g.ids().join(lists, [*k, "id"], "left")
            .select(*k, "id", F.coalesce("neighbors", empty_ids()).alias("neighbors"))
            .withColumn("n_neighbors", F.size("neighbors").cast("bigint")))


def degrees(g: Graph) -> DataFrame:
    """``(keys..., id, in_degree, out_degree)``, 0 when absent.

    One aggregation over vertices and both edge ends, so no join is needed.
    """
    k = g.k
    rows = (g.ids().select(*k, "id", F.lit(0).alias("i"), F.lit(0).alias("o"))
            .unionByName(g.edges.select(*k, F.col("dst").alias("id"), F.lit(1).alias("i"),
                                        F.lit(0).alias("o")))
            .unionByName(g.edges.select(*k, F.col("src").alias("id"), F.lit(0).alias("i"),
                                        F.lit(1).alias("o"))))
    return rows.groupBy(*k, "id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                      F.sum("o").cast("bigint").alias("out_degree"))


def average_degree(g: Graph) -> DataFrame:
    """``(keys..., avg_degree)``: mean number of distinct neighbours, NULL for no vertex.

    Σ k(v) is twice the number of linked pairs, so no per-vertex table is built.
    """
    rows = (undirected(g).select(*g.k, F.lit(2).alias("nbrs"), F.lit(0).alias("v"))
            .unionByName(g.ids().select(*g.k, F.lit(0).alias("nbrs"), F.lit(1).alias("v"))))
    return per_key(g, rows, F.try_divide(F.sum("nbrs").cast("double"),
                                         F.sum("v").cast("double")).alias("avg_degree"))


def degree_distribution(g: Graph) -> DataFrame:
    """``(keys..., in_degree, out_degree, n_vertices)``."""
    return degrees(g).groupBy(*g.k, "in_degree", "out_degree").agg(
        F.count(F.lit(1)).alias("n_vertices"))
