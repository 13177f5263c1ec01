from landfall.datasets import read_dataset
from landfall.intel import jobs
from landfall.plans.archive import archive_feeds
from tests.helpers import row_multiset, session_settings


def test_line_numbers_are_preserved_across_file_splits(spark, landing, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 101)]
    paths = ["vulns/2024/11/23/a.json", "vulns/2024/11/24/b [1].ndjson"]
    for path in paths:
        landing.put(path, "\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        archive_feeds(
            spark, landing.root, "2024/11", data_dir := str(tmp_path / "data")
        )

    expected = [
        (path, *numbered_line)
        for path in paths
        for numbered_line in enumerate(lines, start=1)
    ]
    assert row_multiset(read_dataset(spark, data_dir, "vuln_lines")) == row_multiset(
        expected
    )
    assert read_dataset(spark, data_dir, "scan_records").isEmpty()


def test_report_runs_on_archived_data(spark, landing, tmp_path):
    for name in ("a.json", "b.json.gz"):
        landing.put_lines(f"scanner/2024/11/23/05/{name}", {"ip": name, "cve": ["V-1"]})
    landing.put_lines(
        "scanner/2024/11/22/05/too early.json", {"ip": "c", "cve": ["V-1"]}
    )
    revisions = [
        {"id": "V-1", "vulnStatus": status} for status in ("Received", "Analyzed")
    ]
    landing.put_lines("vulns/2024/11/23/a.json", *revisions)
    bulletin = '<bulletin><advisory id="1"><vuln>V-1</vuln></advisory></bulletin>'
    landing.put("advisories/2024/11/24/a.xml", bulletin)

    data_dir = str(tmp_path / "data")
    archive_feeds(spark, landing.root, "2024/11/23", data_dir, catchup=True)
    report_df = jobs.probed_vulnerabilities(spark, data_dir)
    assert row_multiset(report_df) == row_multiset(
        [("V-1", 2, 2, True, "Analyzed", None, 1)]
    )
