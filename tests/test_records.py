"""Parsing, file loading and money reports against values worked out by hand.

All names, ids and amounts are made up for the tests.
"""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from netstats.functions.text import split_delimited, unquote
from netstats.operators.components import largest_component
from netstats.operators.graph import Graph
from netstats.plans import finance
from netstats.plans.imports import import_source_files
from netstats.sources import donation_lines, receipts
from netstats.sources.saved_tables import read_saved
from netstats.sources.tables import SCHEMAS

ANA, BIA, CID = "00000000001", "00000000002", "00000000003"


def receipt(entry_id, donor, recipient, amount, day="01/09/2016", city=1, name="ANA",
            kind="RECURSOS DE PESSOAS FISICAS"):
    return (entry_id, str(entry_id), day, city, recipient, donor, name, kind, amount, None, None)


@pytest.fixture
def tables(spark):
    """A function that writes tables into a new folder and returns its path."""
    def write(**rows):
        folder = tempfile.mkdtemp(prefix="netstats-tables-")
        for name, values in rows.items():
            spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


@pytest.mark.parametrize(("line", "expected"), [
    ('"a";"JOSE;b;c', ["a", "JOSE;b;c"]), ('"a";"', ["a", ""]), ('a;"b ""c"";d\r', ["a", 'b "c";d']),
    ('"a;b";c"d;e', ["a;b", 'c"d', "e"]), ('"a";"b;"";c";', ["a", 'b;";c', ""]), ("", [""])])
def test_an_unclosed_quote_ends_with_its_line(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(F.transform(split_delimited(F.col("line")), unquote)).first()[0] == expected


def test_a_very_long_quoted_field_is_split(spark):
    long = "x;" * 100_000
    df = spark.createDataFrame([(f'"{long}";"a ""b""";c',)], "line string")
    fields = df.select(F.transform(split_delimited(F.col("line")), unquote)).first()[0]
    assert fields == [long, 'a "b"', "c"]


def test_receipts_trim_tabs_and_reject_amounts_that_do_not_fit(spark):
    raw = spark.createDataFrame([
        receipt(1, f"\t{ANA} ", BIA, "10,00\t"), receipt(2, "\t", BIA, "1,00"),
        receipt(3, ANA, BIA, "1" * 17), receipt(4, ANA, BIA, "1.234,56"),
        receipt(5, ANA, None, "1"), receipt(1, f"\t{ANA} ", BIA, "10,00\t")],
        SCHEMAS["donation_receipts"])
    valid = receipts.parse_donation_receipts(raw, ["donor_id", "amount"]).collect()
    assert [tuple(r) for r in valid] == [(1, ANA, Decimal("10.00"))]
    rejected = {r.entry_id: r.reason for r in receipts.donation_receipt_rejects(raw).collect()}
    assert rejected == {2: "missing_donor", 3: "bad_amount", 4: "bad_amount", 5: "missing_recipient"}


def donation_line(donor=ANA, amount="12,5", city="007", fields=33):
    values = [""] * fields
    for at, value in {2: "01/09/2016", 6: city, 12: f" {BIA}\t", 14: "R1", 16: donor, 17: "SILVA; ANA",
                      25: amount, 29: "#NULO#"}.items():
        if at < fields:
            values[at] = value
    return ";".join(f'"{v}"' for v in values)


def test_donation_lines(spark):
    lines = [donation_line() + "\r", donation_line(fields=29), donation_line(donor="#NULO#"),
             donation_line(amount="1.000,00"), donation_line(city="x"), ""]
    split = donation_lines.split_donation_lines(spark.createDataFrame(
        [(i, "f", i, line) for i, line in enumerate(lines)], SCHEMAS["donation_lines"]))
    row, = donation_lines.typed_donations(split).collect()
    assert tuple(row) == (0, "01/09/2016", 7, BIA, "R1", ANA, "SILVA; ANA", Decimal("12.50"), None)
    assert {r.line_id: r.reason for r in donation_lines.rejected_lines(split).collect()} == {
        1: "short", 2: "missing_donor", 3: "bad_amount", 4: "bad_number", 5: "short"}


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_source_files_are_loaded_in_their_encoding(spark, encoding):
    folder = tempfile.mkdtemp(prefix="netstats-files-")
    candidate = [""] * 46
    candidate[7], candidate[10], candidate[13] = "GARÇAS", "JOSÉ; O GRANDE", ANA
    line = ";".join(f'"{v}"' for v in candidate)
    for kind, lines in (("c", ["header", line, "", line]), ("d", ["header", donation_line()])):
        os.makedirs(f"{folder}/{kind}")
        with open(f"{folder}/{kind}/{kind}.csv", "w", encoding=encoding, newline="") as f:
            f.write("".join(text + "\r\n" for text in lines))
    out = f"{folder}/out"
    got = import_source_files(spark, f"{folder}/c", f"{folder}/d", out, encoding, header=True)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("candidates", "c.csv", 3, 2, 1, None), ("donations", "d.csv", 1, 1, 0, Decimal("12.50"))]
    names = read_saved(spark, f"{out}/candidates").select("city", "name").distinct().collect()
    assert [tuple(r) for r in names] == [("GARÇAS", "JOSÉ; O GRANDE")]


def test_party_concentration(spark, tables):
    party = "PARTIDO POLITICO"
    folder = tables(
        parties=[("PA", 1, "A"), ("PB", 2, "B")],
        donation_receipts=[
            receipt(1, "P1", ANA, "30", name="Direcao pa Norte", kind=party),
            receipt(2, "P1", ANA, "10", name="DIRECAO", kind=party),  # same committee, unnamed
            receipt(3, "P2", ANA, "35", name="DIRECAO PB", kind=party),
            receipt(4, BIA, ANA, "25"),
            receipt(5, "P3", BIA, "8", city=2, name="PAB", kind=party)])  # not a party's code
    got = {r.city_code: tuple(r)[1:] for r in finance.party_concentration_by_city(spark, folder).collect()}
    assert got == {1: (Decimal(100), "PA", Decimal(40), 0.4), 2: (Decimal(8), None, Decimal(0), 0.0)}


def test_donor_retention(spark, tables):
    folder = tables(donation_receipts=[
        receipt(1, ANA, BIA, "1", "02/10/2016"), receipt(2, ANA, CID, "2", "03/10/2016"),
        receipt(3, ANA, BIA, "4", "2016-10-30"), receipt(4, BIA, CID, "8", "01/10/2016"),
        receipt(5, CID, BIA, "9", "03/10/2016"), receipt(6, CID, BIA, "9", "31/02/2016")])
    assert [tuple(r) for r in finance.donor_retention_between_rounds(spark, folder).collect()] == [
        (ANA, 1, Decimal(1), 2, Decimal(6))]


def test_an_empty_network_has_no_largest_component(spark):
    vertices = spark.createDataFrame([], "id string, name string, party string")
    edges = spark.createDataFrame([], "src string, dst string, amount decimal(28,2)")
    components = spark.createDataFrame([], "id string, component string")
    assert largest_component(Graph(vertices, edges), components).count() == 0
