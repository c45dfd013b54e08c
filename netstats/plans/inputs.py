"""Typed inputs shared by the jobs: accepted candidacies, valid receipts, merged edges.

Each helper reads the raw tables of a folder with declared schemas and
returns a lazy DataFrame, so every job still gets column pruning and filter
pushdown down to the Parquet scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.operators.graph import Graph, clean_graph, dedup_vertices, merge_edges
from netstats.operators.iterate import materialize
from netstats.session import ensure_checkpoint_dir
from netstats.sources.receipts import parse_donation_receipts, valid_filings
from netstats.sources.registry import parse_candidacy_lines
from netstats.sources.tables import read_table

# The city whose network the study reports by default: the largest municipality.
DEFAULT_CITY = "PORTO DAS GARÇAS"

EDGE_COLUMNS = ["donor_id", "recipient_id", "amount"]


def candidacies(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Accepted registry rows (optionally of one city)."""
    return parse_candidacy_lines(read_table(spark, folder, "candidacy_lines"), city)


def valid_receipts(spark: SparkSession, folder: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Valid receipts, each filing once, with only the named columns."""
    return parse_donation_receipts(read_table(spark, folder, "donation_receipts"), columns)


def seeds(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Seed vertices ``(keys..., id, name, party)`` from candidacy rows, one per tax id."""
    return dedup_vertices(rows.select(*keys, F.col("tax_id").alias("id"), "name", "party"), keys)


def donation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """M: one edge per (donor, recipient) with the exact amount sum, no self-donations."""
    return merge_edges(valid_receipts(spark, folder, EDGE_COLUMNS))


def city_tables(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> tuple[DataFrame, DataFrame]:
    """A city's seeds and all merged edges, for jobs that join them several times.

    The registry and the receipts are read and parsed once: the seeds, and the
    few columns that edges need, are written and read back. Edges are merged
    later, after each join has left only those that touch the city.
    """
    filings = materialize(valid_filings(read_table(spark, folder, "donation_receipts"), EDGE_COLUMNS))
    return materialize(seeds(candidacies(spark, folder, city))), merge_edges(filings.distinct())


def city_graph(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> Graph:
    """The clean one-hop donation network around the candidates of one city."""
    return clean_graph(*city_tables(spark, folder, city))


def registry_graph(spark: SparkSession, folder: str) -> Graph:
    """The clean network seeded by every registered candidate."""
    return clean_graph(seeds(candidacies(spark, folder)), donation_edges(spark, folder),
                       national=True)


def all_cities_graph(spark: SparkSession, folder: str) -> Graph:
    """One independent clean network per city, keyed by ``city``, built in one job."""
    rows = candidacies(spark, folder).where(F.col("city").isNotNull())
    return clean_graph(seeds(rows, ("city",)), donation_edges(spark, folder), keys=("city",),
                       national=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs inside the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "netstats-output", f"{name}-{uuid.uuid4().hex[:12]}")
