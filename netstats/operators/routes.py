"""Shortest routes by length from one vertex to all that it reaches.

Each round, the vertices whose distance has just improved offer their
successors a route through them. A vertex whose distance improves again later
is opened again, so the result is exact whatever the lengths, after as many
rounds as the longest of these routes has edges. Edges from those whom nobody
leads to are on no route, except the source's own, so the rounds leave them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.iterate import RoundStore, materialize


def shortest_routes(edges: DataFrame, source: str | None, store: RoundStore | None = None) -> DataFrame:
    """``(id, distance, previous_id)`` of everyone reached from ``source`` over ``edges (src, dst, length)``.

    Lengths are positive. ``previous_id`` is the vertex before ``id`` on a shortest route.
    """
    store = store or RoundStore()
    spark = edges.sparkSession
    onward = edges.select(F.col("dst").alias("src")).unionByName(spark.createDataFrame([(source,)], "src string"))
    edges = materialize(edges.join(onward.distinct(), "src", "left_semi").where(F.col("dst") != F.lit(source))
                        .select("src", "dst", "length"))
    state = spark.createDataFrame([(source, 0.0, None, True)] if source is not None else [],
                                  "id string, distance double, previous_id string, open boolean")
    index, n_open = 0, 1
    while n_open:
        index += 1
        offers = (edges.join(state.where("open").select(F.col("id").alias("src"), "distance"), "src")
                  .groupBy(F.col("dst").alias("id"))
                  .agg(F.min(F.struct((F.col("distance") + F.col("length")).alias("distance"),
                                      F.col("src").alias("previous_id"))).alias("offer")))
        better = F.col("distance").isNull() | (F.col("offer.distance") < F.col("distance"))
        stepped = state.join(offers, "id", "full").select(
            "id", F.when(better, F.col("offer.distance")).otherwise(F.col("distance")).alias("distance"),
            F.when(better, F.col("offer.previous_id")).otherwise(F.col("previous_id")).alias("previous_id"),
            F.coalesce(better, F.lit(False)).alias("open"))
        state, n_open = store.save(stepped, index, F.col("open"), ["id", "distance", "previous_id", "open"])
    return state.where(F.col("id") != F.lit(source)).select("id", "distance", "previous_id")
