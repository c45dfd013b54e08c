"""A network as it stood at several moments, all built and measured in one job.

Every vertex and edge is found once, with the moment from which it belongs to
the network, and then copied into the graph of each moment from there on.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph
from netstats.operators.iterate import materialize


def growing_graph(seeds: DataFrame, links: DataFrame, moments: list[datetime.date], key: str) -> Graph:
    """One clean graph per moment, keyed by ``key``.

    ``seeds (id, ...)`` belong to all of them. ``links (src, dst, since)`` holds
    each directed link with its first moment. Others join with their first link
    to a seed, and links among them count once both ends have joined.
    """
    links = materialize(links.select("src", "dst", "since"))
    seeds = materialize(seeds.select("id"))
    touched = (links.join(seeds.withColumnRenamed("id", "dst"), "dst", "left_semi")
               .select(F.col("src").alias("id"), "since")
               .unionByName(links.join(seeds.withColumnRenamed("id", "src"), "src", "left_semi")
                            .select(F.col("dst").alias("id"), "since")))
    joined = (touched.join(seeds, "id", "left_anti").groupBy("id").agg(F.min("since").alias("since"))
              .unionByName(seeds.withColumn("since", F.lit(min(moments, default=None)).cast("date"))))
    joined = materialize(joined)
    ends = [joined.select(F.col("id").alias(end), F.col("since").alias(f"{end}_since")) for end in ("src", "dst")]
    edges = (links.join(ends[0], "src").join(ends[1], "dst")
             .select("src", "dst", F.greatest("since", "src_since", "dst_since").alias("since")))
    all_moments = F.array(*[F.lit(m) for m in sorted(moments)]).cast("array<date>")

    def from_then_on(rows: DataFrame) -> DataFrame:
        later = F.explode(F.filter(all_moments, lambda m: m >= F.col("since"))).alias(key)
        return materialize(rows.select(later, "*").drop("since"))

    return Graph(from_then_on(joined), from_then_on(edges), (key,))
