"""How often each of the 16 ways to link three vertices occurs in a network.

Only triangles are listed. Two links that share a vertex are counted by formula
from how many links of each kind it has, less those that a third link closes;
and triples with a single link or none follow from the number of vertices. So
the work grows with the triangles, not with the pairs of a hub's neighbours.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.clustering import close_triangles, oriented_links
from netstats.operators.graph import Graph
from netstats.operators.iterate import materialize

# Names of the patterns as in the triad census (Holland and Leinhardt, 1970). The
# first three digits count the mutual, the one-way and the missing links.
PATTERNS = ["003", "012", "102", "021D", "021U", "021C", "111D", "111U", "030T", "030C", "201", "120D",
            "120U", "120C", "210", "300"]

# A vertex with two links, by what each link is to it, gives these open patterns.
OPEN = {("out", "out"): "021D", ("in", "in"): "021U", ("in", "out"): "021C", ("both", "in"): "111D",
        ("both", "out"): "111U", ("both", "both"): "201"}

# Closed patterns by the same pairs at the three corners, in order.
CLOSED = {"in+in in+out out+out": "030T", "in+out in+out in+out": "030C", "both+in both+in out+out": "120D",
          "both+out both+out in+in": "120U", "both+in both+out in+out": "120C",
          "both+both both+in both+out": "210", "both+both both+both both+both": "300"}

WIDE = "decimal(38,0)"


def _seen_from_other_end(kind: F.Column) -> F.Column:
    return F.when(kind == "out", "in").when(kind == "in", "out").otherwise(kind)


def _links(g: Graph) -> DataFrame:
    """``(lo, hi, w)``: each linked pair once, with what the link is to ``lo``: out, in or both."""
    upward = g.edges.select(F.col("src").alias("lo"), F.col("dst").alias("hi"), F.lit(True).alias("up"))
    kind = F.when(F.col("w") == 2, "both").when(F.col("up"), "out").otherwise("in")
    return materialize(oriented_links(g).join(upward, ["lo", "hi"], "left").select("lo", "hi", kind.alias("w")))


def _corners(links: DataFrame) -> DataFrame:
    """``(corners)`` of each triangle: the pair of links at each of its three vertices, all sorted."""
    uv, vx, ux = (F.col(c) for c in ("w_uv", "w_vx", "w_ux"))
    pairs = [(uv, ux), (_seen_from_other_end(uv), vx), (_seen_from_other_end(ux), _seen_from_other_end(vx))]
    return close_triangles(links, []).select(F.array_sort(F.array(*[
        F.array_join(F.array_sort(F.array(*pair)), "+") for pair in pairs])).alias("corners"))


def three_vertex_patterns(g: Graph) -> DataFrame:
    """``(pattern, n_triples)``: sets of three vertices by pattern, always 16 rows."""
    n = g.vertices.count()
    links = _links(g)
    ends = links.select(F.explode(F.array(
        F.struct(F.col("lo").alias("id"), F.col("w").alias("kind")),
        F.struct(F.col("hi").alias("id"), _seen_from_other_end(F.col("w")).alias("kind")))).alias("e"))
    counts = {kind: F.count(F.when(F.col("e.kind") == kind, 1)).cast("decimal(19,0)").alias(kind)
              for kind in ("in", "out", "both")}
    per_vertex = ends.groupBy("e.id").agg(*counts.values())
    pairs = {pattern: F.col(a) * F.col(b) if a != b else F.floor(F.col(a) * (F.col(a) - 1) / 2)
             for (a, b), pattern in OPEN.items()}
    sums = per_vertex.agg(*[F.sum(c.cast(WIDE)).alias(p) for p, c in pairs.items()],
                          *[F.sum(kind).alias(kind) for kind in counts]).first().asDict()
    found = {p: int(sums[p] or 0) for p in OPEN.values()}
    one_way, mutual = int(sums["out"] or 0), int(sums["both"] or 0) // 2

    for row in _corners(links).groupBy("corners").count().collect():  # seven rows at most
        found[CLOSED[" ".join(row["corners"])]] = row["count"]
        for corner in row["corners"]:
            found[OPEN[tuple(corner.split("+"))]] -= row["count"]
    # Each link stands in n - 2 triples; those with a second link are known by now.
    found["012"] = one_way * (n - 2) - sum(int(p[1]) * found[p] for p in found)
    found["102"] = mutual * (n - 2) - sum(int(p[0]) * found[p] for p in found)
    found["003"] = n * (n - 1) * (n - 2) // 6 - sum(found.values())
    return g.vertices.sparkSession.createDataFrame(
        [(p, Decimal(found.get(p, 0))) for p in PATTERNS], f"pattern string, n_triples {WIDE}")
