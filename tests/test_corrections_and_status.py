"""Corrections without a receipt and statuses on donation days, worked out by hand.

All ids, amounts and dates are made up for the tests.
"""

from datetime import date, datetime

import pytest

from netstats.plans import records
from netstats.sources.tables import SCHEMAS

ANA, BIA, JOSE = "00000000001", "00000000002", "00000000091"


def receipt(entry_id, number, day, recipient, amount="10,00"):
    return (entry_id, number, day, 1, recipient, JOSE, "JOSE", "RECURSOS DE PESSOAS FISICAS", amount, None,
            datetime(2016, 10, 1))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("records")
    noon = datetime(2016, 9, 10, 12)
    tables = {
        "donation_receipts": [
            receipt(1, "a", "09/09/2016", ANA), receipt(2, "b", "10/09/2016", ANA),
            receipt(3, None, "11/09/2016", ANA), receipt(4, "a", "10/09/2016", BIA),
            receipt(5, "c", "10/09/2016", BIA, amount=None)],
        "receipt_amendments": [
            (1, ANA, "a", "EXCLUSAO", None, None, noon),  # names a receipt
            (2, ANA, "c", "EXCLUSAO", None, None, noon),  # the number is another recipient's
            (3, ANA, None, "RETIFICACAO", "5,00", None, noon),
            (3, ANA, None, "RETIFICACAO", "5,00", None, noon),  # sent twice
            (4, BIA, "c", "RETIFICACAO", "5,00", None, noon)],  # its receipt has no amount, so it isn't valid
        "candidacy_status_log": [
            (1, ANA, 2016, 0, "registered", datetime(2016, 9, 10, 0)),
            (2, ANA, 2016, 2, "accepted", datetime(2016, 9, 10, 23, 59)),
            (3, ANA, 2016, 14, "withdrawn", datetime(2016, 9, 11, 8)),
            (4, ANA, 2016, 14, "withdrawn", datetime(2016, 9, 11, 8)),
            (5, ANA, 2016, 2, "accepted", datetime(2016, 9, 12, 0))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_corrections_that_name_no_valid_receipt(spark, folder):
    found = records.unmatched_amendments(spark, folder).select("amendment_id", "recipient_id", "receipt_no").collect()
    assert sorted(map(tuple, found)) == [(2, ANA, "c"), (3, ANA, None), (4, BIA, "c")]


def test_status_at_the_end_of_the_donation_day(spark, folder):
    found = records.receipts_status_asof(spark, folder).collect()
    assert sorted(map(tuple, found)) == [
        (1, ANA, date(2016, 9, 9), None, False),  # before the first change
        (2, ANA, date(2016, 9, 10), 2, False),  # the later of two changes that day
        (3, ANA, date(2016, 9, 11), 14, True),  # not yet the change at midnight
        (4, BIA, date(2016, 9, 10), None, False)]  # no change at all
