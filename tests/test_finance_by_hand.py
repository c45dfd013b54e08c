"""Money reports on a small election whose results are worked out by hand.

People, receipts and amounts are made up for the test. Ana, Bia and Caio are
funded candidates, Davi is not; 50 is not registered and 91 only gives.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from netstats.plans import finance
from netstats.sources.tables import SCHEMAS

ANA, BIA, CAIO, DAVI, OTHER, JOSE = (f"{n:011d}" for n in (1, 2, 3, 4, 50, 91))
COMMITTEE = "99000000000109"
OWN, PERSON, PARTY, CANDIDATE = (finance.OWN_RESOURCES, finance.PERSONS, finance.PARTY, finance.OTHER_CANDIDATES)


def candidate(line_id, tax_id, name, city, party, gender, result):
    fields = ["#NULO#"] * 46
    for position, value in {5: "PB", 6: "1", 7: city, 9: "VEREADOR", 10: name, 12: "10", 13: tax_id, 18: party,
                            26: "01/01/1970", 30: gender, 43: "1", 44: result}.items():
        fields[position] = value
    return line_id, "f", line_id, ";".join(f'"{f}"' for f in fields)


def receipt(entry_id, number, day, city, recipient, donor, name, kind, amount, filed=None):
    return (entry_id, number, f"{day:02d}/09/2016", city, recipient, donor, name, kind, amount, None,
            filed or datetime(2016, 9, day, 12))


RECEIPTS = [
    receipt(1, "r1", 1, 1, ANA, JOSE, "José  Silva", PERSON, "100,00"),
    receipt(1, "r1", 1, 1, ANA, JOSE, "José  Silva", PERSON, "100,00"),
    receipt(2, "r1", 1, 1, ANA, JOSE, "JOSE SILVA", PERSON, "50,50", datetime(2016, 9, 30)),
    receipt(3, "r3", 2, 1, ANA, ANA, "ANA", OWN, "10,00"),
    receipt(4, "r4", 2, 1, BIA, JOSE, "josé silva", PERSON, "200,00"),
    receipt(5, "r5", 3, 1, BIA, ANA, "ANA", CANDIDATE, "20,00"),
    receipt(6, "r6", 4, 1, ANA, BIA, "BIA", CANDIDATE, "5,00"),
    receipt(7, "r7", 5, 2, CAIO, BIA, "BIA", CANDIDATE, "7,00"),
    receipt(8, "r8", 6, 2, CAIO, COMMITTEE, "PARTY", PARTY, "1000,00"),
    receipt(9, "r9", 6, 2, OTHER, COMMITTEE, "PARTY", PARTY, "30,00"),
    receipt(10, "r10", 6, 2, CAIO, ANA, "ANA", CANDIDATE, "1,00"),
    receipt(11, "r11", 6, 2, CAIO, ANA, "ANA", CANDIDATE, "one"),
]


def money(*amounts):
    return tuple(Decimal(str(a)) for a in amounts)


def day(number):
    return date(2016, 9, number)


EXPECTED = {
    "donor_totals": [(JOSE, 3, *money(350.5), 2, day(1), day(2)), (ANA, 3, *money(31), 3, day(2), day(6)),
                     (BIA, 2, *money(12), 2, day(4), day(5)), (COMMITTEE, 2, *money(1030), 2, day(6), day(6))],
    "recipient_funding_profile": [
        (ANA, 4, *money(165.5, 10, 150.5, 0, 5, 0)), (BIA, 2, *money(220, 0, 200, 0, 20, 0)),
        (CAIO, 3, *money(1008, 0, 0, 1000, 8, 0)), (OTHER, 1, *money(30, 0, 0, 30, 0, 0))],
    "hub_donors": [(1, COMMITTEE, 2, *money(1030)), (2, JOSE, 2, *money(350.5)), (3, ANA, 2, *money(21)),
                   (4, BIA, 2, *money(12))],
    "reciprocal_donation_pairs": [(ANA, BIA, *money(20, 5))],
    "party_flow_matrix": [("PA", "PB", 1, *money(20)), ("PB", "PA", 2, *money(12)), ("PA", "PA", 1, *money(1))],
    "party_homophily": [("ALPHA", 2, 0, 0.0), ("BETA", 2, 1, 0.5)],
    "cross_city_donations": [("ALPHA", "BETA", 2, *money(8))],
    "self_funding_share": [(ANA, *money(165.5, 10), 10 / 165.5), (BIA, *money(220, 0), 0.0),
                           (CAIO, *money(1008, 0), 0.0), (OTHER, *money(30, 0), 0.0)],
    "donor_name_variants": [(JOSE, 3, 1, "JOSE SILVA")],
    "reused_receipt_numbers": [(ANA, "r1", 2, 1, *money(150.5))],
    "unregistered_recipients": [(OTHER, 1, *money(30))],
    "late_filed_receipts": [(2, ANA, day(1), datetime(2016, 9, 30), 29)],
    # Women have 165.50 and 220, men 1008 and nothing.
    "funding_gap_by_candidate_group": [("VEREADOR", "FEMININO", "ELEITO", 2, 2, *money(385.5), 192.75),
                                       ("VEREADOR", "MASCULINO", "ELEITO", 2, 1, *money(1008), 504.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("election")
    lines = [candidate(1, ANA, "ANA", "ALPHA", "PA", "FEMININO", "ELEITO"),
             candidate(2, BIA, "BIA", "ALPHA", "PB", "FEMININO", "ELEITO"),
             candidate(3, CAIO, "CAIO", "BETA", "PA", "MASCULINO", "ELEITO"),
             candidate(4, DAVI, "DAVI", "BETA", "PB", "MASCULINO", "ELEITO")]
    for name, rows in {"candidacy_lines": lines, "donation_receipts": RECEIPTS,
                       "municipalities": [(1, "ALPHA", "PB"), (2, "BETA", "PB")]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{target}/{name}.parquet")
    return str(target)


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, folder, report):
    found = [tuple(row) for row in getattr(finance, report)(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED[report], key=str)


def test_candidates_without_receipts(spark, folder):
    assert [row["tax_id"] for row in finance.candidates_without_receipts(spark, folder).collect()] == [DAVI]
