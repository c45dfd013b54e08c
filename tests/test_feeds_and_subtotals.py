"""Corrections and bursts from streams in parts, subtotals, and comparison of deliveries."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from netstats.plans import finance, inputs
from netstats.plans.imports import delivery_changes
from netstats.sources.tables import SCHEMAS, read_table
from netstats.streaming import corrections
from netstats.streaming import receipts as stream

START = datetime(2016, 9, 1)


def receipt(entry_id, recipient, receipt_no, filed, day="01/09/2016", donor="9", amount="10,00"):
    return (entry_id, receipt_no, day, 1, recipient, donor, None, "PARTIDO POLITICO", amount, None,
            START + timedelta(days=filed))


def correction(amendment_id, recipient, receipt_no, amended, seconds=0):
    return (amendment_id, recipient, receipt_no, "EXCLUSAO", None, None,
            START + timedelta(days=amended, seconds=seconds))


def write_parts(spark, folder, table, parts):
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(
            os.path.join(folder, table, f"part{number}"))


def test_corrections_find_receipts_in_any_order(spark, tmp_path):
    # The feeds are made up: one correction comes before its receipt, one long after it.
    write_parts(spark, str(tmp_path), "donation_receipts", [
        [receipt(1, "a", "r1", 0), receipt(2, "a", "r2", 5), receipt(3, "b", None, 0)],
        [receipt(1, "a", "r1", 0), receipt(4, "a", "r1", 20), receipt(5, "c", "late", 1)],
        [receipt(6, "d", "r6", 3, amount="ten"), receipt(7, "e", "last", 60)]])
    write_parts(spark, str(tmp_path), "receipt_amendments", [
        [correction(10, "a", "r1", 30), correction(11, "a", "r2", 4), correction(12, "b", None, 1),
         correction(13, "c", "late", 2)],
        [correction(10, "a", "r1", 30), correction(14, "a", "r1", 30, seconds=1), correction(15, "d", "r6", 4)],
        [correction(16, "e", "last", 59), correction(17, "a", "r1", 20)]])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run(parts):
        corrections.match_corrections(
            stream.receipt_stream(spark, f"{tmp_path}/donation_receipts/{parts}/*.parquet", 1),
            corrections.amendment_stream(spark, f"{tmp_path}/receipt_amendments/{parts}/*.parquet", 1), out, ckpt)

    run("part0")
    early = {(r.amendment_id, r.entry_id) for r in corrections.read_matches(spark, out).collect()}
    assert early == {(10, 1), (11, None), (12, None), (13, None)}
    assert [tuple(r)[:2] for r in corrections.read_matches(spark, out, lateness_days=3).collect()
            if r.entry_id is None] == [(12, None)]
    run("part*")
    found = sorted(((r.amendment_id, r.entry_id) for r in corrections.read_matches(spark, out).collect()), key=str)
    assert found == [(10, 1), (10, 4), (11, None), (12, None), (13, 5), (14, 4), (15, None), (16, None), (17, 1),
                     (17, 4)]


def test_a_late_gift_joins_bursts(spark, tmp_path):
    write_parts(spark, str(tmp_path), "donation_receipts", [
        [receipt(1, "a", None, 0, "01/09/2016", "x"), receipt(2, "a", None, 0, "02/09/2016", "y"),
         receipt(3, "a", None, 0, "04/09/2016", "x", "2,50"), receipt(4, "b", None, 0, "04/09/2016", "b")],
        [receipt(5, "a", None, 9, "03/09/2016", "z"), receipt(1, "a", None, 0, "01/09/2016", "x"),
         receipt(6, "a", None, 9, "no day"), receipt(7, "a", None, 9, "06/09/2016", "x")]])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def bursts(parts, gap=1):
        source = stream.receipt_stream(spark, f"{tmp_path}/donation_receipts/{parts}/*.parquet", 1)
        stream.refresh_gift_days(source, out, ckpt, merge_every=2)
        return sorted((r.recipient_id, r.first_date.day, r.last_date.day, r.n_receipts, r.n_donors,
                       float(r.total_amount)) for r in stream.read_bursts(spark, out, gap).collect())

    assert bursts("part0") == [("a", 1, 2, 2, 2, 20.0), ("a", 4, 4, 1, 1, 2.5), ("b", 4, 4, 1, 1, 10.0)]
    assert bursts("part*") == [("a", 1, 4, 4, 3, 32.5), ("a", 6, 6, 1, 1, 10.0), ("b", 4, 4, 1, 1, 10.0)]
    assert bursts("part*", gap=2)[0] == ("a", 1, 6, 5, 3, 42.5)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_subtotal_equals_its_own_query(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    kept = ["office", "party", "state"]
    registry = finance.candidate_registry(spark, folder).select(F.col("tax_id").alias("recipient_id"), "office", "party")
    towns = read_table(spark, folder, "municipalities").select("city_code", "state")
    receipts = (inputs.valid_receipts(spark, folder).join(registry, "recipient_id", "left")
                .join(towns, "city_code", "left").toPandas())
    found = finance.income_by_office_party_state(spark, folder).toPandas()
    for mask in range(8):
        by = [c for i, c in enumerate(kept) if mask >> i & 1]
        part = found[[all(row[f"all_{name}"] == (c not in by) for c, name in zip(
            kept, ("offices", "parties", "states"), strict=True)) for _, row in found.iterrows()]]
        groups = receipts.groupby(by, dropna=False) if by else [((), receipts)]
        expected = {tuple(None if k != k else k for k in (key if isinstance(key, tuple) else (key,))):
                    (len(rows), rows["amount"].sum(), rows["donor_id"].nunique()) for key, rows in groups}
        got = {tuple(row[c] for c in by): (row["n_receipts"], row["total_amount"], row["n_donors"])
               for _, row in part.iterrows()}
        assert got.keys() == expected.keys()
        for key, (n, total, donors) in expected.items():
            assert got[key][:2] == (n, total)
            assert got[key][2] == (donors if donors <= 100 else pytest.approx(donors, rel=0.05))


def test_changes_between_deliveries(spark):
    fields = "source_file string, line string"
    earlier = spark.createDataFrame([("f", "same\r"), ("f", "gone"), ("f", "twice"), ("f", "twice"), ("f", "Case"),
                                     ("f", "two\r\r"), (None, "x")], fields)
    later = spark.createDataFrame([("f", "same"), ("f", "twice"), ("f", "case"), ("g", "gone"), ("f", "two\r"),
                                   (None, "x"), (None, "x")], fields)
    expected = {("f", "gone", 1, 0), ("g", "gone", 0, 1), ("f", "twice", 2, 1), ("f", "Case", 1, 0),
                ("f", "case", 0, 1), ("f", "two\r", 1, 0), ("f", "two", 0, 1), (None, "x", 1, 2)}
    assert {tuple(r) for r in delivery_changes(earlier, later).collect()} == expected
    assert {(f, line, b, a) for f, line, a, b in map(tuple, delivery_changes(later, earlier).collect())} == expected
    assert delivery_changes(earlier, earlier).collect() == []
