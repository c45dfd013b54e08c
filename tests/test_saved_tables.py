"""Tables kept across runs: versions, upserts and reruns, on rows made up for the tests."""

import os
from datetime import datetime

import pytest

from netstats.plans import records
from netstats.sources.saved_tables import read_saved, save_table
from netstats.sources.tables import SCHEMAS

ANA, BIA = "00000000001", "00000000002"


def day(n):
    return datetime(2016, 9, n)


def deliver(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_an_unfinished_version_is_never_read(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_saved(spark, table) is None
    save_table(spark.range(2), table)
    os.makedirs(f"{table}/version=2")  # as a failed write leaves it
    assert read_saved(spark, table).count() == 2
    save_table(spark.range(5), table)
    assert read_saved(spark, table).count() == 5
    assert sorted(os.listdir(table)) == ["version=1", "version=2", "version=3"]


@pytest.fixture
def status_logs(spark, tmp_path):
    """A first log and a later one that holds one new change and repeats an old one."""
    first = [(1, ANA, 2016, 0, "registered", day(1)), (2, ANA, 2016, 2, "accepted", day(3)),
             (3, BIA, 2016, 0, "registered", day(2)), (3, BIA, 2016, 0, "registered", day(2))]
    later = [(4, BIA, 2016, 14, "withdrawn", day(5)), (2, ANA, 2016, 2, "accepted", day(3))]
    return (deliver(spark, tmp_path / "first", candidacy_status_log=first),
            deliver(spark, tmp_path / "later", candidacy_status_log=later))


def test_current_status_takes_up_new_changes_and_a_rerun_changes_nothing(spark, tmp_path, status_logs):
    out = str(tmp_path / "out")
    columns = ("tax_id", "status_code", "n_changes")
    assert rows(records.candidacy_status_current(spark, status_logs[0], out), *columns) == [
        (ANA, 2, 2), (BIA, 0, 1)]
    for _ in range(2):
        assert rows(records.candidacy_status_current(spark, status_logs[1], out), *columns) == [
            (ANA, 2, 2), (BIA, 14, 2)]
    assert rows(read_saved(spark, f"{out}/status_current"), *columns) == [(ANA, 2, 2), (BIA, 14, 2)]


def test_a_new_change_closes_the_interval_before_it(spark, tmp_path, status_logs):
    out = str(tmp_path / "out")
    columns = ("log_id", "valid_from", "valid_to", "is_current")
    records.candidacy_status_history(spark, status_logs[0], out)
    assert rows(records.candidacy_status_history(spark, status_logs[1], out), *columns) == [
        (1, day(1), day(3), False), (2, day(3), None, True), (3, day(2), day(5), False), (4, day(5), None, True)]


def test_corrections_delivered_later_join_the_earlier_ones(spark, tmp_path):
    receipts = [(i, f"R{i}", "01/09/2016", 1, ANA, BIA, "B", "P", "10,00", None, day(1)) for i in (1, 2, 3)]
    first = deliver(spark, tmp_path / "first", donation_receipts=receipts, receipt_amendments=[
        (1, ANA, "R1", "RETIFICACAO", "7,50", None, day(2)), (2, ANA, "R2", "RETIFICACAO", "8,00", None, day(2))])
    later = deliver(spark, tmp_path / "later", donation_receipts=receipts, receipt_amendments=[
        (3, ANA, "R2", "EXCLUSAO", None, None, day(4))])
    out = str(tmp_path / "out")
    columns = ("entry_id", "CAST(amount AS double)", "amended")

    def corrected(folder):
        return sorted(tuple(r) for r in records.apply_receipt_amendments(spark, folder, out)
                      .selectExpr(*columns).collect())

    assert corrected(first) == [(1, 7.5, True), (2, 8.0, True), (3, 10.0, False)]
    assert corrected(later) == corrected(later) == [(1, 7.5, True), (3, 10.0, False)]


def test_rejected_rows_go_to_a_quarantine_beside_the_accepted_ones(spark, tmp_path):
    good = [""] * 46
    good[13] = ANA
    lines = [";".join(f'"{v}"' for v in good), '"cut";"short"']
    folder = deliver(
        spark, tmp_path / "in", candidacy_lines=[(i, "f", i, line) for i, line in enumerate(lines)],
        donation_receipts=[(1, "R1", "01/09/2016", 1, ANA, BIA, "B", "P", "10,00", None, day(1)),
                           (2, "R2", "01/09/2016", 1, ANA, " ", "B", "P", "10,00", None, day(1))])
    out = str(tmp_path / "out")
    records.parse_candidacy_lines(spark, folder, output=out)
    records.parse_donation_receipts(spark, folder, out)
    kept = {name: read_saved(spark, f"{out}/{name}").count() for name in (
        "candidacies", "candidacy_line_rejects", "valid_receipts", "donation_receipt_rejects")}
    assert kept == dict.fromkeys(kept, 1)
