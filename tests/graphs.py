"""Small hand-made graphs with known statistics, shared by the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from netstats.operators.graph import Graph, clean_graph, dedup_vertices, merge_edges


def pad(n: int) -> str:
    return f"{n:011d}"


# Candidates of city ALPHA (id, party); candidate 1 is listed twice.
GOLDEN_SEEDS = [(1, "PA"), (1, "PA"), (2, "PA"), (3, "PB"), (4, "PB"), (5, "PC"), (6, "PC"),
                (7, "PA")]
# (donor, recipient, amount) receipts.
GOLDEN_RECEIPTS = [(1, 2, "100.00"), (1, 2, "50.50"), (2, 1, "10.00"), (2, 3, "20.00"),
                   (3, 1, "30.00"), (3, 4, "40.00"), (4, 4, "999.00"), (5, 6, "60.00"),
                   (8, 1, "70.00"), (4, 9, "80.00"), (8, 9, "90.00"), (9, 10, "5.00"),
                   (11, 12, "7.00")]


def golden_graph(spark: SparkSession) -> Graph:
    seeds = spark.createDataFrame(
        [(pad(i), f"CAND {i}", p) for i, p in GOLDEN_SEEDS], "id string, name string, party string")
    receipts = spark.createDataFrame(
        [(pad(s), pad(d), Decimal(a)) for s, d, a in GOLDEN_RECEIPTS],
        "donor_id string, recipient_id string, amount decimal(18,2)")
    return clean_graph(dedup_vertices(seeds), merge_edges(receipts))


def plain_graph(spark: SparkSession, n_vertices: int, edges: list[tuple[int, int]]) -> Graph:
    """Every vertex a seed; ids are the numbers as zero-padded text."""
    seeds = spark.createDataFrame([(pad(i), None, None) for i in range(1, n_vertices + 1)],
                                  "id string, name string, party string")
    receipts = spark.createDataFrame([(pad(s), pad(d), Decimal(1)) for s, d in edges],
                                     "donor_id string, recipient_id string, amount decimal(18,2)")
    return clean_graph(seeds, merge_edges(receipts))
