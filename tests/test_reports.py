"""Whole jobs: written outputs, document order and reruns."""

import glob
import os
import tempfile

import pytest

from netstats.plans import inputs, reports
from netstats.sources.saved_tables import newest_complete
from tests.reference import rows_of_spark


def test_export_files_concatenate_into_the_sorted_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="netstats-dot-"), "doc")
    lines = reports.city_network_export(spark, folder, name='A "quoted" \\ name', output=out)
    expected = [r.line for r in lines.orderBy("section", "line").collect()]
    written = []
    for part in sorted(glob.glob(os.path.join(out, "version=1", "part-*"))):
        with open(part, encoding="utf-8") as handle:
            written += handle.read().splitlines()
    assert written == expected
    assert expected[0] == 'digraph "A \\"quoted\\" \\\\ name" {' and expected[-1] == "}"


def test_report_rerun_adds_a_version_and_returns_the_same_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="netstats-report-"), "report")
    first = rows_of_spark(reports.city_network_report(spark, folder, output=out))
    second = rows_of_spark(reports.city_network_report(spark, folder, output=out))
    assert first == second and len(first) == 1
    for table in ("vertices", "edges", "summary", "candidacy_line_rejects",
                  "donation_receipt_rejects"):
        assert newest_complete(spark, os.path.join(out, table), "version=") == 2


def test_a_second_city_in_the_same_folder_gets_its_own_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cities = [r.city for r in inputs.candidacies(spark, folder).groupBy("city").count()
              .orderBy("count", "city", ascending=[False, True]).limit(2).collect()]
    shared = os.path.join(tempfile.mkdtemp(prefix="netstats-report-"), "report")
    for city in cities:
        fresh = rows_of_spark(reports.city_community_report(spark, folder, city, max_iter=3))
        assert rows_of_spark(reports.city_community_report(
            spark, folder, city, max_iter=3, output=shared)) == fresh


@pytest.mark.parametrize("job", [reports.city_network_report, reports.city_network_export,
                                 reports.amended_city_network_summary])
def test_a_network_is_built_from_sources_that_were_parsed_once(spark, data_root, monkeypatch, job):
    class Built(Exception):
        pass

    def stop(seeds, merged, *args, **kwargs):
        raise Built(*seeds.inputFiles(), *merged.inputFiles())

    for module in (inputs, reports):
        monkeypatch.setattr(module, "clean_graph", stop)
    with pytest.raises(Built) as built:
        job(spark, os.path.join(data_root, "sf0.001"))
    assert built.value.args  # each join with the raw tables would parse them again
    assert not [f for f in built.value.args if "donation_receipts" in f or "candidacy_lines" in f]
