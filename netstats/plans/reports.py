"""Whole study jobs: raw tables in, network, statistics and reports written out.

Each job parses both sources, sets rejected lines and filings aside, builds
the city network, writes its tables and returns the reported rows. Outputs go
to the given folder (or a new one inside the shared checkpoint folder); a
rerun adds a new version of each. Iterative steps keep their per-round state under
``<output>/_state``, in a folder named for the input files' versions and the
job's parameters, so only an interrupted run of the same job over the same
input resumes.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.functions.text import strip
from netstats.operators import chance, clustering, community, mixing, paths
from netstats.operators.graph import Graph, clean_graph, merge_edges
from netstats.operators.iterate import RoundStore, materialize
from netstats.plans import finance, inputs, records
from netstats.plans.inputs import DEFAULT_CITY, scratch_folder
from netstats.plans.summary import SUMMARY_COLUMNS, network_summary
from netstats.sources import amendments
from netstats.sources.dot import dot_lines, write_dot
from netstats.sources.receipts import donation_receipt_rejects
from netstats.sources.registry import candidacy_line_rejects
from netstats.sources.saved_tables import save_table
from netstats.sources.tables import read_table


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    return save_table(df, os.path.join(folder, name))


def _state_folder(spark: SparkSession, folder: str, output: str, *parameters: object) -> str:
    """Where this job over these input files keeps its loop state."""
    versions = None
    for name in ("candidacy_lines", "donation_receipts"):
        files = read_table(spark, folder, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        versions = files if versions is None else versions.unionByName(files)
    version = versions.distinct().agg(F.bit_xor(F.xxhash64(*versions.columns))).first()[0]
    key = hashlib.sha256(repr((version, *parameters)).encode()).hexdigest()[:16]
    return os.path.join(output, "_state", key)


def build_city_network(spark: SparkSession, folder: str, city: str, output: str) -> Graph:
    """Parse, quarantine and build the clean city network, writing its tables."""
    _write(candidacy_line_rejects(read_table(spark, folder, "candidacy_lines")), output,
           "candidacy_line_rejects")
    _write(donation_receipt_rejects(read_table(spark, folder, "donation_receipts")), output,
           "donation_receipt_rejects")
    g = inputs.city_graph(spark, folder, city)
    vertices = _write(g.vertices, output, "vertices")
    edges = _write(g.edges, output, "edges")
    return Graph(vertices, edges)


def city_network_report(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                        output: str | None = None, n: int = 400, seed: int = 42) -> DataFrame:
    """Raw tables in; the city's network tables and one-row summary written out."""
    output = output or scratch_folder(spark, "city_network_report")
    g = build_city_network(spark, folder, city, output)
    summary = network_summary(g, n, seed, _state_folder(spark, folder, output, city, n, seed)) \
        .select(F.lit(city).alias("city"), *SUMMARY_COLUMNS)
    return _write(summary, output, "summary")


def city_community_report(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                          max_iter: int = 20, output: str | None = None) -> DataFrame:
    """Raw tables in; communities with their members and dominant party written out."""
    output = output or scratch_folder(spark, "city_community_report")
    g = build_city_network(spark, folder, city, output)
    labeled = community.label_propagation(
        g, max_iter, RoundStore(os.path.join(
            _state_folder(spark, folder, output, city, max_iter), "labels")))
    labeled = _write(labeled.select("id", "name", "party", "label"), output, "vertex_labels")
    members = _write(community.community_members(labeled), output, "community_members")
    majority = _write(community.community_majority(labeled), output, "community_majority")
    return (majority.join(members, "label")
            .select("label", "members", "party", "occurrences", "size"))


def city_network_export(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                        name: str | None = None, output: str | None = None) -> DataFrame:
    """Raw tables in; the network written as an ordered graph description document."""
    output = output or scratch_folder(spark, "city_network_export")
    g = inputs.city_graph(spark, folder, city)
    lines = dot_lines(g, city if name is None else name)
    write_dot(lines, output)
    return lines


def amended_city_network_summary(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                                 n: int = 400, seed: int = 42) -> DataFrame:
    """Headline statistics after receipt corrections (withdrawn gifts make no edge)."""
    valid = inputs.valid_receipts(spark, folder, ["receipt_no", "recipient_id", "donor_id",
                                                  "amount"])
    corrected = amendments.apply_amendments(valid, read_table(spark, folder, "receipt_amendments"))
    # The graph is built from several joins with the gifts, which are corrected once for all of them.
    gifts = materialize(corrected.select(*inputs.EDGE_COLUMNS))
    seeds = materialize(inputs.seeds(inputs.candidacies(spark, folder, city)))
    return network_summary(clean_graph(seeds, merge_edges(gifts)), n, seed)


def network_versus_chance(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                          n_random: int = 10, n: int = 400, seed: int = 42,
                          output: str | None = None) -> DataFrame:
    """A city network's statistics beside those of random networks with the same degrees.

    Writes the random networks' edges to ``random_edges`` below ``output``.
    """
    output = output or scratch_folder(spark, "network_versus_chance")
    g = inputs.city_graph(spark, folder, city)
    edges = _write(chance.random_networks(g, n_random, seed), output, "random_edges")
    # The observed network is number 0, so one keyed job measures them all.
    numbers = F.explode(F.sequence(F.lit(0), F.lit(n_random))).alias("network")
    every = Graph(g.ids().select(numbers, "id"),
                  edges.unionByName(g.edges.select(F.lit(0).alias("network"), "src", "dst")), ("network",))
    parts = {"avg_clustering": clustering.average_clustering(every),
             "avg_path_length": paths.average_path_length(every, n, seed),
             "assortativity": mixing.assortativity(every)}
    values = spark.createDataFrame([(name, None, None) for name in parts],
                                   "statistic string, network int, value double")
    for name, part in parts.items():
        values = values.unionByName(part.select(F.lit(name).alias("statistic"), "network",
                                                F.col(name).alias("value")))
    by_chance = F.when(F.col("network") > 0, F.col("value"))
    return values.groupBy("statistic").agg(
        F.max(F.when(F.col("network") == 0, F.col("value"))).alias("observed"),
        F.avg(by_chance).alias("null_mean"), F.stddev_samp(by_chance).alias("null_sd"))


def candidate_audit_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One row per funded campaign with its warning signs, so that auditors know where to look first.

    Every sign is a count per recipient, and all are added up in one exchange.
    """
    money = "decimal(28,2)"
    valid = inputs.valid_receipts(spark, folder, ["receipt_no", "recipient_id", "donor_id", "amount"])
    corrected = amendments.apply_amendments(valid, read_table(spark, folder, "receipt_amendments"))
    rejected = donation_receipt_rejects(read_table(spark, folder, "donation_receipts"))
    passed_on = finance.pass_through_donations(spark, folder).select("via_id", "in_entry_id").distinct()
    signs = {
        "n_receipts": valid.select("recipient_id", "amount"),
        "n_late": finance.late_filed_receipts(spark, folder),
        "n_reused": finance.reused_receipt_numbers(spark, folder),
        "n_inactive": records.receipts_status_asof(spark, folder).where("inactive"),
        "n_passed_on": passed_on.withColumnRenamed("via_id", "recipient_id"),
        "n_corrected": corrected.select("recipient_id"),
        "n_rejected": rejected.select(strip(F.col("recipient_id")).alias("recipient_id")),
        "n_unregistered": finance.unregistered_recipients(spark, folder).select("recipient_id"),
    }
    rows = None
    for name, df in signs.items():
        amount = F.col("amount") if name == "n_receipts" else F.lit(None)
        part = df.select("recipient_id", F.lit(name).alias("sign"), amount.cast("decimal(18,2)").alias("amount"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("recipient_id").agg(
        F.sum("amount").cast(money).alias("total_amount"),
        *[F.count(F.when(F.col("sign") == name, 1)).alias(name) for name in signs]).where("n_receipts > 0")
    sheet = counts.withColumns({"n_withdrawn": F.col("n_receipts") - F.col("n_corrected"),
                                "registered": F.col("n_unregistered") == 0})
    warnings = ["n_late", "n_reused", "n_inactive", "n_passed_on", "n_withdrawn", "n_rejected"]
    n_signs = sum(((F.col(c) > 0).cast("int") for c in warnings), (~F.col("registered")).cast("int"))
    return sheet.select("recipient_id", "n_receipts", "total_amount", *warnings, "registered",
                        n_signs.alias("n_signs"))
