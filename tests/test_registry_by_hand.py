"""People with several registry lines, worked out by hand. All names and ids are made up."""

import pytest

from netstats.plans import finance
from netstats.sources.tables import SCHEMAS

ANA, BIA, CAIO, DAVI = (f"{n:011d}" for n in (1, 2, 3, 4))
MISSING = "#NULO#"


def line(line_id, tax_id, name, city, party, office="VEREADOR"):
    fields = [MISSING] * 46
    for position, value in {5: "PB", 6: "1", 7: city, 9: office, 10: name, 12: "10", 13: tax_id, 18: party,
                            26: "01/01/1970", 30: "FEMININO", 43: "1", 44: "ELEITO"}.items():
        fields[position] = value
    return line_id, "f", line_id, ";".join(f'"{f}"' for f in fields)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("registry")
    lines = [line(1, ANA, "ANA", "BETA", "PB"), line(2, ANA, "ANA", "ALPHA", "PB"), line(3, ANA, "ANA", "ALPHA", MISSING),
             line(4, BIA, "BIA", "ALPHA", "PA"), line(5, BIA, "BIA", "ALPHA", "PA"),
             line(6, CAIO, "CAIO", "BETA", "PA", "VEREADOR"), line(7, CAIO, "CAIO", "BETA", "PA", "PREFEITO"),
             (8, "f", 8, f'"cut";"short";"{DAVI}"')]
    spark.createDataFrame(lines, SCHEMAS["candidacy_lines"]).write.parquet(f"{target}/candidacy_lines.parquet")
    return str(target)


def test_one_row_for_each_person(spark, folder):
    found = finance.candidate_registry(spark, folder).select("tax_id", "name", "party", "city", "office", "n_lines")
    assert sorted(map(tuple, found.collect())) == [
        (ANA, "ANA", "PB", "ALPHA", "VEREADOR", 3),  # a missing party comes last
        (BIA, "BIA", "PA", "ALPHA", "VEREADOR", 2),
        (CAIO, "CAIO", "PA", "BETA", "PREFEITO", 2)]


def test_people_whose_lines_disagree(spark, folder):
    found = finance.registry_conflicts(spark, folder).collect()
    assert sorted(map(tuple, found)) == [
        (ANA, 3, 3, ["ALPHA", "BETA"], ["PB"]),
        (CAIO, 2, 2, ["BETA"], ["PA"])]  # only the office differs
