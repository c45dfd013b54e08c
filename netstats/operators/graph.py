"""The directed weighted graph and the steps that build a clean one.

A ``Graph`` is two DataFrames: ``vertices (keys..., id, attributes...)`` and
``edges (keys..., src, dst, amount)``. ``keys`` names optional columns that
split one table into many independent graphs (for example one graph per
city); every operator groups and joins on them, so a thousand small networks
are computed in one distributed job instead of a driver loop.

A clean graph has unique ids per key, no self-loops, no parallel edges, and
every edge endpoint is a vertex of the same key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize
from netstats.sources.registry import pick_one_per_id


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = ()

    @property
    def k(self) -> list[str]:
        return list(self.keys)

    def ids(self) -> DataFrame:
        return self.vertices.select(*self.keys, "id")


def dedup_vertices(rows: DataFrame, keys: tuple[str, ...] = (), id_col: str = "id",
                   attrs: tuple[str, ...] = ("name", "party")) -> DataFrame:
    """One vertex per id (per key): attributes of the row with the smallest
    attributes in order, NULLs last in each. Rows with a NULL id are dropped."""
    rows = rows.where(F.col(id_col).isNotNull())
    picked = pick_one_per_id(rows, id_col, list(attrs), list(attrs), list(keys))
    return picked.withColumnRenamed(id_col, "id") if id_col != "id" else picked


def merge_edges(receipts: DataFrame, src: str = "donor_id", dst: str = "recipient_id",
                amount: str = "amount", count_col: str | None = None) -> DataFrame:
    """One edge per (src, dst) with the exact sum of amounts, without self-loops.

    ``a→b`` and ``b→a`` stay separate edges. The sum is a partial aggregate, so
    a donor that appears on a large share of all receipts is combined on the map
    side before the shuffle.
    """
    aggs = [F.sum(amount).alias("amount")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return (receipts.where(F.col(src).isNotNull() & F.col(dst).isNotNull()
                           & (F.col(src) != F.col(dst)))
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(*aggs))


def outsiders(seeds: DataFrame, edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Ids one hop outside the seed set: ``(keys..., id, role)``.

    role is 'donor' (src of an edge into a seed), 'recipient' (dst of an edge
    from a seed) or 'both'. The edge table is joined to the seeds, never the
    other way round, so the work grows with the seeds' edges only. For a single
    graph that is a semi-join, which Spark applies before it merges receipts.
    """
    k = list(keys)
    how = "inner" if k else "left_semi"
    seed_ids = seeds.select(*k, "id")
    as_donor = (edges.select("src", "dst")
                .join(seed_ids.withColumnRenamed("id", "dst"), "dst", how)
                .select(*k, F.col("src").alias("id"), F.lit(1).alias("is_donor"),
                        F.lit(0).alias("is_recipient")))
    as_recipient = (edges.select("src", "dst")
                    .join(seed_ids.withColumnRenamed("id", "src"), "src", how)
                    .select(*k, F.col("dst").alias("id"), F.lit(0).alias("is_donor"),
                            F.lit(1).alias("is_recipient")))
    found = (as_donor.unionByName(as_recipient)
             .join(seed_ids, [*k, "id"], "left_anti")
             .groupBy(*k, "id")
             .agg(F.max("is_donor").alias("d"), F.max("is_recipient").alias("r")))
    role = (F.when((F.col("d") == 1) & (F.col("r") == 1), F.lit("both"))
             .when(F.col("d") == 1, F.lit("donor")).otherwise(F.lit("recipient")))
    return found.select(*k, "id", role.alias("role"))


def expand_vertices(seeds: DataFrame, edges: DataFrame, keys: tuple[str, ...] = (),
                    attrs: tuple[str, ...] = ("name", "party")) -> DataFrame:
    """Seeds plus their one-hop outsiders, the outsiders with NULL attributes."""
    k = list(keys)
    extra = outsiders(seeds, edges, keys).select(
        *k, "id", *[F.lit(None).cast("string").alias(a) for a in attrs])
    return seeds.select(*k, "id", *attrs).unionByName(extra)


def induced_edges(vertices: DataFrame, edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Edges whose two endpoints are vertices (of the same key)."""
    k = list(keys)
    ids = vertices.select(*k, "id")
    if not k:
        return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                     .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
                     .select("src", "dst", "amount"))
    # With many graphs, one id can belong to very many of them (a national
    # party committee is an outsider of every city). Each edge therefore looks
    # up the graphs of its endpoint with fewer memberships and only checks the
    # other endpoint, so the work is bounded by the smaller membership list.
    member_count = ids.groupBy("id").agg(F.count(F.lit(1)).alias("m"))
    counted = (edges.join(member_count.withColumnRenamed("id", "src")
                          .withColumnRenamed("m", "m_src"), "src")
                    .join(member_count.withColumnRenamed("id", "dst")
                          .withColumnRenamed("m", "m_dst"), "dst"))
    probe_src = F.col("m_src") <= F.col("m_dst")
    probed = counted.select(
        "src", "dst", "amount",
        F.when(probe_src, F.col("src")).otherwise(F.col("dst")).alias("probe"),
        F.when(probe_src, F.col("dst")).otherwise(F.col("src")).alias("other"))
    return (probed.join(ids.withColumnRenamed("id", "probe"), "probe")
                  .join(ids.withColumnRenamed("id", "other"), [*k, "other"], "left_semi")
                  .select(*k, "src", "dst", "amount"))


def clean_graph(seeds: DataFrame, merged: DataFrame, keys: tuple[str, ...] = (),
                attrs: tuple[str, ...] = ("name", "party"), materialized: bool = True,
                national: bool = False) -> Graph:
    """The one-hop network of a seed set.

    ``seeds`` holds one row per (keys..., id) with its attributes (see
    ``dedup_vertices``); ``merged`` is the merged edge table (``merge_edges``).
    V = seeds ∪ one-hop outsiders, E = merged edges with both ends in V: an
    edge between two admitted outsiders is kept, and seeds without edges stay.
    Both tables are materialized once, since every metric reads them. When the
    seeds are ``national``, nearly all merged edges are needed for both tables
    and are kept between the two writes. Otherwise each table merges only the
    receipts that touch its vertices.
    """
    if not materialized:
        vertices = expand_vertices(seeds, merged, keys, attrs)
        return Graph(vertices, induced_edges(vertices, merged, keys), tuple(keys))
    if national:
        merged = merged.persist()
    try:
        vertices = materialize(expand_vertices(seeds, merged, keys, attrs))
        edges = materialize(induced_edges(vertices, merged, keys))
    finally:
        if national:
            merged.unpersist()
    return Graph(vertices, edges, tuple(keys))
