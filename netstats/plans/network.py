"""Jobs over the donation network of a city (or of the whole registry).

Every function takes a session and the folder holding the raw tables and
returns a DataFrame; parameters have the study's defaults. The graph is
built lazily from the raw tables and materialized once per job. Jobs with an
``output`` also write their table below it (without one, below a new folder
inside the shared checkpoint folder).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.operators import (brokers, clustering, community, components, core, degree, growth, influence,
                                mixing, paths, patterns, reach, resilience, routes)
from netstats.operators.graph import Graph, clean_graph, outsiders
from netstats.operators.numbering import number_graph
from netstats.plans import inputs
from netstats.plans.inputs import DEFAULT_CITY
from netstats.plans.summary import SUMMARY_COLUMNS, network_summary
from netstats.operators.iterate import materialize
from netstats.sources.dot import dot_lines
from netstats.sources.receipts import valid_filings
from netstats.sources.saved_tables import save_table
from netstats.sources.tables import read_table


def candidate_vertices(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Seed vertices of a city: one row per tax id with one name and party."""
    return inputs.seeds(inputs.candidacies(spark, folder, city))


def donation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Merged directed donation edges (src, dst, amount) without self-donations."""
    return inputs.donation_edges(spark, folder)


def outsider_vertices(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Donors and recipients one hop outside the city's seeds, with their role."""
    return outsiders(candidate_vertices(spark, folder, city), inputs.donation_edges(spark, folder))


def seed_internal_edges(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Merged edges with both ends among the city's seeds."""
    ids = candidate_vertices(spark, folder, city).select("id")
    return (inputs.donation_edges(spark, folder)
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst", "amount"))


def _graph(spark: SparkSession, folder: str, city: str) -> Graph:
    return inputs.city_graph(spark, folder, city)


def _save(df: DataFrame, output: str | None, name: str) -> DataFrame:
    return save_table(df, os.path.join(output or inputs.scratch_folder(df.sparkSession, name), name))


def clean_network_vertices(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                           output: str | None = None) -> DataFrame:
    """Vertices of the city's clean network, seeds plus one-hop outsiders, as table ``vertices``."""
    return _save(clean_graph(*inputs.city_tables(spark, folder, city), materialized=False).vertices,
                 output, "vertices")


def clean_network_edges(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                        output: str | None = None) -> DataFrame:
    """Edges of the city's clean network, merged edges with both ends in it, as table ``edges``."""
    return _save(_graph(spark, folder, city).edges, output, "edges")


def network_size(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.graph_size(_graph(spark, folder, city))


def vertex_adjacency(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.adjacency(_graph(spark, folder, city))


def vertex_neighbors(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.neighbors(_graph(spark, folder, city))


def vertex_degrees(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.degrees(_graph(spark, folder, city))


def degree_distribution(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.degree_distribution(_graph(spark, folder, city))


def average_degree(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return degree.average_degree(_graph(spark, folder, city))


def edge_endpoint_degrees(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return mixing.edge_degrees(_graph(spark, folder, city))


def degree_assortativity(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return mixing.assortativity(_graph(spark, folder, city))


def neighborhood_links(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return clustering.neighborhood_links(_graph(spark, folder, city))


def local_clustering(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return clustering.local_clustering(_graph(spark, folder, city))


def average_clustering(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return clustering.average_clustering(_graph(spark, folder, city))


def path_landmarks(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                   n: int = 400, seed: int = 42) -> DataFrame:
    return paths.sample_landmarks(_graph(spark, folder, city), n, seed)


def landmark_distances(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                       n: int = 400, seed: int = 42) -> DataFrame:
    g = _graph(spark, folder, city)
    return paths.shortest_paths(g, paths.sample_landmarks(g, n, seed))


def average_path_length(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                        n: int = 400, seed: int = 42) -> DataFrame:
    return paths.average_path_length(_graph(spark, folder, city), n, seed)


def exact_average_path_length(spark: SparkSession, folder: str,
                              city: str = DEFAULT_CITY) -> DataFrame:
    return paths.exact_path_stats(_graph(spark, folder, city))


def approx_average_path_length(spark: SparkSession, folder: str, city: str | None = DEFAULT_CITY,
                               n_sources: int = 2048, seed: int = 42) -> DataFrame:
    """Estimated pair count and mean distance from a uniform sample of targets.

    City ``None`` means the whole-registry network.
    """
    g = (inputs.registry_graph(spark, folder) if city is None
         else _graph(spark, folder, city))
    return paths.approx_path_stats(g, n_sources, seed)


def weak_components(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return components.weak_components(_graph(spark, folder, city))


def strong_components(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return components.strong_components(_graph(spark, folder, city))


def largest_weak_component(spark: SparkSession, folder: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    g = _graph(spark, folder, city)
    return components.largest_component(g, components.weak_components(g))


def largest_strong_component(spark: SparkSession, folder: str,
                             city: str = DEFAULT_CITY) -> DataFrame:
    g = _graph(spark, folder, city)
    return components.largest_component(g, components.strong_components(g))


def component_size_distribution(spark: SparkSession, folder: str,
                                city: str = DEFAULT_CITY) -> DataFrame:
    g = _graph(spark, folder, city)
    numbered = number_graph(g)
    return components.component_size_distribution(
        g, components.weak_components(g, numbered=numbered), components.strong_components(g, numbered=numbered))


def community_labels(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                     max_iter: int = 20) -> DataFrame:
    return community.label_propagation(_graph(spark, folder, city), max_iter) \
        .select("id", "name", "party", "label")


def community_members(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                      max_iter: int = 20) -> DataFrame:
    return community.community_members(community_labels(spark, folder, city, max_iter))


def community_majority(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                       max_iter: int = 20) -> DataFrame:
    return community.community_majority(community_labels(spark, folder, city, max_iter))


def city_network_summary(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                         n: int = 400, seed: int = 42) -> DataFrame:
    """The eight headline statistics of one city's network."""
    return network_summary(_graph(spark, folder, city), n, seed)


def network_dot_lines(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                      name: str | None = None) -> DataFrame:
    return dot_lines(_graph(spark, folder, city), city if name is None else name)


def vertex_profile(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                   max_iter: int = 20, output: str | None = None) -> DataFrame:
    """One row per vertex with degrees, neighbourhood size, clustering,
    components and community label, as table ``vertex_profile``."""
    g = _graph(spark, folder, city)
    numbered = number_graph(g)
    weak = components.weak_components(g, numbered=numbered).withColumnRenamed("component", "weak_component")
    strong = (components.strong_components(g, numbered=numbered)
              .withColumnRenamed("component", "strong_component"))
    labels = community.label_propagation(g, max_iter, numbered=numbered).select("id", "label")
    profile = (g.vertices.select("id", "name", "party")
               .join(degree.degrees(g), "id")
               .join(degree.neighbor_counts(g), "id")
               .join(clustering.local_clustering(g), "id", "left")
               .join(weak, "id").join(strong, "id").join(labels, "id")
               .select("id", "name", "party", "in_degree", "out_degree", "n_neighbors",
                       "clustering_coefficient", "weak_component", "strong_component", "label"))
    return _save(profile, output, "vertex_profile")


def all_cities_network_summary(spark: SparkSession, folder: str,
                               n: int = 400, seed: int = 42,
                               output: str | None = None) -> DataFrame:
    """Headline statistics of every city's own network, computed in one job, as table ``city_summaries``."""
    g = inputs.all_cities_graph(spark, folder)
    summary = network_summary(g, n, seed)
    towns = read_municipalities(spark, folder)
    unique_code = (towns.groupBy(F.col("city_name").alias("city"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min("city_code").alias("city_code"))
                   .where(F.col("n") == 1).drop("n"))
    return _save(summary.join(unique_code, "city", "left").select("city", "city_code", *SUMMARY_COLUMNS),
                 output, "city_summaries")


def read_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "municipalities")


def whole_registry_network_summary(spark: SparkSession, folder: str,
                                   n: int = 400, seed: int = 42) -> DataFrame:
    return network_summary(inputs.registry_graph(spark, folder), n, seed)


def whole_registry_communities(spark: SparkSession, folder: str,
                               max_iter: int = 20) -> DataFrame:
    labeled = community.label_propagation(inputs.registry_graph(spark, folder), max_iter)
    return community.community_majority(labeled)


def ego_network_summary(spark: SparkSession, folder: str, tax_id: str | None = None,
                        n: int = 400, seed: int = 42) -> DataFrame:
    """Headline statistics of one candidate's one-hop network.

    Without ``tax_id`` the registered candidate receiving the most valid
    receipts is used (ties to the smallest id), found by Spark.
    """
    rows = inputs.candidacies(spark, folder)
    if tax_id is None:
        tax_id = busiest_candidate(spark, folder)
    seed_rows = inputs.seeds(rows.where(F.col("tax_id") == F.lit(tax_id)))
    # A tax id with no accepted registry row is still the seed, with NULL attributes.
    seed_row = (spark.createDataFrame([(tax_id,)], "id string")
                .join(seed_rows, "id", "left").select("id", "name", "party"))
    g = clean_graph(seed_row, inputs.donation_edges(spark, folder))
    return network_summary(g, n, seed).select(F.lit(tax_id).alias("tax_id"), *SUMMARY_COLUMNS)


def busiest_candidate(spark: SparkSession, folder: str) -> str:
    """The registered tax id that received the most valid receipts (ties to the smallest)."""
    registered = inputs.candidacies(spark, folder).select(F.col("tax_id").alias("recipient_id"))
    counts = (inputs.valid_receipts(spark, folder, ["recipient_id"])
              .join(registered.distinct(), "recipient_id", "left_semi")
              .groupBy("recipient_id").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), "recipient_id").limit(1).collect()
    if top:
        return top[0]["recipient_id"]
    first = registered.orderBy("recipient_id").limit(1).collect()
    return first[0]["recipient_id"] if first else ""


def donation_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone in the national network by the support that reaches them, also through others."""
    return influence.influence(inputs.donation_edges(spark, folder))


def hub_removal_resilience(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """How a city's network falls apart when its best-connected members are taken out."""
    return resilience.hub_removal(_graph(spark, folder, city))


def party_versus_community_fit(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                               max_iter: int = 20) -> DataFrame:
    """How well detected communities and parties each divide a city's donations."""
    g = _graph(spark, folder, city)
    members = community.label_propagation(g, max_iter).where(F.col("party").isNotNull())
    return community.grouping_fit(members, g.edges, {"community": "label", "party": "party"})


def network_brokers(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Members of a city's network by how many shortest donation paths between others run through them."""
    return brokers.betweenness(_graph(spark, folder, city))


def three_person_patterns(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """How often each way of linking three members occurs in a city's network."""
    return patterns.three_vertex_patterns(_graph(spark, folder, city))


def network_core(spark: SparkSession, folder: str) -> DataFrame:
    """How deep everyone in the national network sits in its densely connected middle."""
    return core.core_numbers(inputs.donation_edges(spark, folder))


def donor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of how many people each member's money can reach nationally, and how closely."""
    return reach.reach(inputs.donation_edges(spark, folder))


def strongest_money_routes(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """The strongest route from one donor to everyone their money can reach.

    An edge is the shorter the larger its amount, so a route is strong through
    large gifts and few hands. Without ``source`` it starts from the donor with
    the most distinct recipients (ties to the larger total, then the smaller id).
    """
    edges = materialize(inputs.donation_edges(spark, folder))
    if source is None:
        widest = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                  .orderBy(F.desc("n"), F.desc("total"), "src").first())
        source = widest and widest["src"]
    return routes.shortest_routes(edges.where("amount > 0").select(
        "src", "dst", (F.lit(1.0) / F.col("amount").cast("double")).alias("length")), source)


def city_network_growth(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                        n: int = 400, seed: int = 42) -> DataFrame:
    """A city's headline statistics as they stood at the end of each week of the campaign.

    Weeks end on Sunday, and each one with a dated gift in any city has a row.
    """
    dated = valid_filings(read_table(spark, folder, "donation_receipts"),
                          ["donor_id", "recipient_id", "donation_date"]).where("donation_date IS NOT NULL")
    firsts = materialize(dated.groupBy(F.col("donor_id").alias("src"), F.col("recipient_id").alias("dst"))
                         .agg(F.min("donation_date").alias("first"), F.collect_set(_sunday("donation_date"))
                              .alias("weeks")))
    weeks = firsts.select(F.explode("weeks").alias("week_end")).distinct()
    links = firsts.where("src <> dst").select("src", "dst", _sunday("first").alias("since"))
    moments = [row["week_end"] for row in weeks.collect()]  # as many as the campaign has weeks
    g = growth.growing_graph(candidate_vertices(spark, folder, city), links, moments, "week_end")
    return (weeks.join(network_summary(g, n, seed), "week_end", "left")
            .fillna(0, ["n_vertices", "n_edges"]).select("week_end", *SUMMARY_COLUMNS))


def _sunday(day: str) -> F.Column:
    """The Sunday that ends a day's week."""
    return F.next_day(F.date_sub(day, 1), "Sunday")
