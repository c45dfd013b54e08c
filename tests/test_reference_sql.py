"""Every query with reference SQL gives the same rows as the SQL run by DuckDB."""

import os

import pytest

from netstats.plans import (finance, finance_sql, network, network_sql, records, records_sql,
                            reports)
from tests.reference import duckdb_over, rows_of_spark, rows_of_sql

CASES = {
    "parse_candidacy_lines": (records.parse_candidacy_lines, records_sql.PARSE_CANDIDACY_LINES_SQL),
    "candidacy_line_rejects": (records.candidacy_line_rejects,
                               records_sql.CANDIDACY_LINE_REJECTS_SQL),
    "parse_donation_receipts": (records.parse_donation_receipts,
                                records_sql.PARSE_DONATION_RECEIPTS_SQL),
    "donation_receipt_rejects": (records.donation_receipt_rejects,
                                 records_sql.DONATION_RECEIPT_REJECTS_SQL),
    "receipts_stream_ingest": (records.receipts_stream_ingest,
                               records_sql.PARSE_DONATION_RECEIPTS_SQL),
    "apply_receipt_amendments": (records.apply_receipt_amendments,
                                 records_sql.APPLY_RECEIPT_AMENDMENTS_SQL),
    "unmatched_amendments": (records.unmatched_amendments, records_sql.UNMATCHED_AMENDMENTS_SQL),
    "candidacy_status_current": (records.candidacy_status_current,
                                 records_sql.CANDIDACY_STATUS_CURRENT_SQL),
    "candidacy_status_history": (records.candidacy_status_history,
                                 records_sql.CANDIDACY_STATUS_HISTORY_SQL),
    "daily_receipts_by_city": (records.daily_receipts_by_city,
                               records_sql.DAILY_RECEIPTS_BY_CITY_SQL),
    "incremental_network_refresh": (records.incremental_network_refresh,
                                    records_sql.INCREMENTAL_NETWORK_REFRESH_SQL),
    "receipts_status_asof": (records.receipts_status_asof, records_sql.RECEIPTS_STATUS_ASOF_SQL),
    "candidate_vertices": (network.candidate_vertices, network_sql.CANDIDATE_VERTICES_SQL),
    "donation_edges": (network.donation_edges, network_sql.DONATION_EDGES_SQL),
    "outsider_vertices": (network.outsider_vertices, network_sql.OUTSIDER_VERTICES_SQL),
    "seed_internal_edges": (network.seed_internal_edges, network_sql.SEED_INTERNAL_EDGES_SQL),
    "clean_network_vertices": (network.clean_network_vertices,
                               network_sql.CLEAN_NETWORK_VERTICES_SQL),
    "clean_network_edges": (network.clean_network_edges, network_sql.CLEAN_NETWORK_EDGES_SQL),
    "network_size": (network.network_size, network_sql.NETWORK_SIZE_SQL),
    "vertex_adjacency": (network.vertex_adjacency, network_sql.VERTEX_ADJACENCY_SQL),
    "vertex_neighbors": (network.vertex_neighbors, network_sql.VERTEX_NEIGHBORS_SQL),
    "vertex_degrees": (network.vertex_degrees, network_sql.VERTEX_DEGREES_SQL),
    "degree_distribution": (network.degree_distribution, network_sql.DEGREE_DISTRIBUTION_SQL),
    "average_degree": (network.average_degree, network_sql.AVERAGE_DEGREE_SQL),
    "edge_endpoint_degrees": (network.edge_endpoint_degrees, network_sql.EDGE_ENDPOINT_DEGREES_SQL),
    "degree_assortativity": (network.degree_assortativity, network_sql.DEGREE_ASSORTATIVITY_SQL),
    "neighborhood_links": (network.neighborhood_links, network_sql.NEIGHBORHOOD_LINKS_SQL),
    "local_clustering": (network.local_clustering, network_sql.LOCAL_CLUSTERING_SQL),
    "average_clustering": (network.average_clustering, network_sql.AVERAGE_CLUSTERING_SQL),
    "path_landmarks": (network.path_landmarks, network_sql.PATH_LANDMARKS_SQL),
    "landmark_distances": (network.landmark_distances, network_sql.LANDMARK_DISTANCES_SQL),
    "average_path_length": (network.average_path_length, network_sql.AVERAGE_PATH_LENGTH_SQL),
    "exact_average_path_length": (network.exact_average_path_length,
                                  network_sql.EXACT_AVERAGE_PATH_LENGTH_SQL),
    "weak_components": (network.weak_components, network_sql.WEAK_COMPONENTS_SQL),
    "strong_components": (network.strong_components, network_sql.STRONG_COMPONENTS_SQL),
    "largest_weak_component": (network.largest_weak_component,
                               network_sql.LARGEST_WEAK_COMPONENT_SQL),
    "largest_strong_component": (network.largest_strong_component,
                                 network_sql.LARGEST_STRONG_COMPONENT_SQL),
    "component_size_distribution": (network.component_size_distribution,
                                    network_sql.COMPONENT_SIZE_DISTRIBUTION_SQL),
    "community_labels": (network.community_labels, network_sql.COMMUNITY_LABELS_SQL),
    "community_members": (network.community_members, network_sql.COMMUNITY_MEMBERS_SQL),
    "community_majority": (network.community_majority, network_sql.COMMUNITY_MAJORITY_SQL),
    "network_summary": (network.city_network_summary, network_sql.NETWORK_SUMMARY_SQL),
    "network_dot_lines": (network.network_dot_lines, network_sql.NETWORK_DOT_LINES_SQL),
    "city_network_report": (reports.city_network_report, network_sql.CITY_NETWORK_REPORT_SQL),
    "city_community_report": (reports.city_community_report,
                              network_sql.CITY_COMMUNITY_REPORT_SQL),
    "city_network_export": (reports.city_network_export, network_sql.CITY_NETWORK_EXPORT_SQL),
    "whole_registry_network_summary": (network.whole_registry_network_summary,
                                       network_sql.WHOLE_REGISTRY_NETWORK_SUMMARY_SQL),
    "whole_registry_communities": (network.whole_registry_communities,
                                   network_sql.WHOLE_REGISTRY_COMMUNITIES_SQL),
    "vertex_profile": (network.vertex_profile, network_sql.VERTEX_PROFILE_SQL),
    "amended_city_network_summary": (reports.amended_city_network_summary,
                                     network_sql.AMENDED_CITY_NETWORK_SUMMARY_SQL),
    "candidate_registry": (finance.candidate_registry, finance_sql.CANDIDATE_REGISTRY_SQL),
    "registry_conflicts": (finance.registry_conflicts, finance_sql.REGISTRY_CONFLICTS_SQL),
    "donor_totals": (finance.donor_totals, finance_sql.DONOR_TOTALS_SQL),
    "recipient_funding_profile": (finance.recipient_funding_profile,
                                  finance_sql.RECIPIENT_FUNDING_PROFILE_SQL),
    "top_donors_per_city": (finance.top_donors_per_city, finance_sql.TOP_DONORS_PER_CITY_SQL),
    "hub_donors": (finance.hub_donors, finance_sql.HUB_DONORS_SQL),
    "reciprocal_donation_pairs": (finance.reciprocal_donation_pairs,
                                  finance_sql.RECIPROCAL_DONATION_PAIRS_SQL),
    "party_flow_matrix": (finance.party_flow_matrix, finance_sql.PARTY_FLOW_MATRIX_SQL),
    "party_homophily": (finance.party_homophily, finance_sql.PARTY_HOMOPHILY_SQL),
    "cross_city_donations": (finance.cross_city_donations, finance_sql.CROSS_CITY_DONATIONS_SQL),
    "self_funding_share": (finance.self_funding_share, finance_sql.SELF_FUNDING_SHARE_SQL),
    "donor_name_variants": (finance.donor_name_variants, finance_sql.DONOR_NAME_VARIANTS_SQL),
    "reused_receipt_numbers": (finance.reused_receipt_numbers,
                               finance_sql.REUSED_RECEIPT_NUMBERS_SQL),
    "unregistered_recipients": (finance.unregistered_recipients,
                                finance_sql.UNREGISTERED_RECIPIENTS_SQL),
    "candidates_without_receipts": (finance.candidates_without_receipts,
                                    finance_sql.CANDIDATES_WITHOUT_RECEIPTS_SQL),
    "cumulative_daily_receipts": (finance.cumulative_daily_receipts,
                                  finance_sql.CUMULATIVE_DAILY_RECEIPTS_SQL),
    "late_filed_receipts": (finance.late_filed_receipts, finance_sql.LATE_FILED_RECEIPTS_SQL),
    "shared_donor_pairs": (finance.shared_donor_pairs, finance_sql.SHARED_DONOR_PAIRS_SQL),
    "funding_gap_by_candidate_group": (finance.funding_gap_by_candidate_group,
                                       finance_sql.FUNDING_GAP_BY_CANDIDATE_GROUP_SQL),
    "pass_through_donations": (finance.pass_through_donations,
                               finance_sql.PASS_THROUGH_DONATIONS_SQL),
    "recover_missing_donors": (finance.recover_missing_donors,
                               finance_sql.RECOVER_MISSING_DONORS_SQL),
}

# Record-level queries also run on the small copy of the tables with nulls,
# repeated rows and repeated keys, when it is present.
ODD_CASES = ["parse_candidacy_lines", "candidacy_line_rejects", "parse_donation_receipts",
             "donation_receipt_rejects", "apply_receipt_amendments", "unmatched_amendments",
             "candidacy_status_current", "candidacy_status_history", "receipts_status_asof",
             "candidate_registry", "registry_conflicts", "donor_totals", "donation_edges",
             "clean_network_edges", "network_summary", "community_majority",
             "funding_gap_by_candidate_group", "pass_through_donations", "recover_missing_donors"]


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, duckdb_over(folder)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    return folder, duckdb_over(folder)


def _check(spark, folder, con, name):
    query, sql = CASES[name]
    df = query(spark, folder)
    columns, want = rows_of_sql(con, sql)
    assert list(df.columns) == columns
    assert rows_of_spark(df) == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    _check(spark, *small, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, *odd, name)
