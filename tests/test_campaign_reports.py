"""Growth, election odds and the audit sheet against separate calculations."""

import os
from collections import Counter

import numpy as np
import pytest
from netstats.operators.odds import fit_log_odds
from netstats.plans import finance, network, records, reports


def test_growth_of_an_unknown_city(spark, data_root):
    rows = network.city_network_growth(spark, os.path.join(data_root, "sf0.001"), city="NOWHERE").collect()
    assert {tuple(row)[1:] for row in rows} == {(0, 0, *[None] * 6)}


def test_odds_are_where_the_slope_is_zero(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 2, 500), rng.normal(5, 3, 500)])
    y = rng.random(500) < 1 / (1 + np.exp(1 - 2 * x[:, 0] + 0.4 * x[:, 1]))
    rows = spark.createDataFrame([(int(a), float(b), int(c)) for (a, b), c in zip(x, y, strict=True)],
                                 "a int, b double, y int")
    found = fit_log_odds(rows, ["a", "b"], "y")
    beta = np.array([found["base"], found["a"], found["b"]])
    design = np.column_stack([np.ones(500), x])
    slope = design.T @ (y - 1 / (1 + np.exp(-design @ beta))) - [0, beta[1], beta[2]]
    assert np.abs(slope).max() < 1e-6
    assert fit_log_odds(rows.where("y = 1"), ["a", "b"], "y") is None
    assert fit_log_odds(rows.where("false"), ["a", "b"], "y") is None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_audit_sheet_counts_each_report(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    sheet = {row["recipient_id"]: row for row in reports.candidate_audit_sheet(spark, folder).collect()}
    valid = records.parse_donation_receipts(spark, folder).select("entry_id", "recipient_id", "amount").collect()
    kept = {row["entry_id"] for row in records.apply_receipt_amendments(spark, folder).collect()}
    unregistered = {row["recipient_id"] for row in finance.unregistered_recipients(spark, folder).collect()}
    counts = {
        "n_receipts": Counter(r["recipient_id"] for r in valid),
        "n_withdrawn": Counter(r["recipient_id"] for r in valid if r["entry_id"] not in kept),
        "n_late": Counter(r["recipient_id"] for r in finance.late_filed_receipts(spark, folder).collect()),
        "n_reused": Counter(r["recipient_id"] for r in finance.reused_receipt_numbers(spark, folder).collect()),
        "n_inactive": Counter(r["recipient_id"] for r in records.receipts_status_asof(spark, folder).collect()
                              if r["inactive"]),
        "n_rejected": Counter((r["recipient_id"] or "").strip()
                              for r in records.donation_receipt_rejects(spark, folder).collect()),
        "n_passed_on": Counter(v for v, _ in {(r["via_id"], r["in_entry_id"]) for r in
                                              finance.pass_through_donations(spark, folder).collect()})}
    assert sheet.keys() == counts["n_receipts"].keys()
    for recipient, row in sheet.items():
        assert {name: row[name] for name in counts} == {name: c[recipient] for name, c in counts.items()}
        assert row["registered"] == (recipient not in unregistered)
        signs = sum(row[name] > 0 for name in counts if name != "n_receipts") + (not row["registered"])
        assert row["n_signs"] == signs
    assert sum(row["total_amount"] for row in sheet.values()) == sum(r["amount"] for r in valid)
