"""End-to-end tests from CSV ingestion to reports and downstream jobs, including malformed input files."""

import pytest

from legwork.plans import loading, report_runs, traffic
from legwork.plans.profiles import duplicate_profiles
from legwork.streaming.files import stream_leg_files
from tests.support import collect_sorted_rows, write_tables

pytestmark = pytest.mark.side_by_side

LEG_HEADER = "passengerId,flightId,from,to,date"


def test_run_fails_on_missing_columns_and_succeeds_after_files_are_fixed(
    spark, tmp_path
):
    output_dir = tmp_path / "out"

    def run_reports():
        return report_runs.run_reports_from_files(spark, str(tmp_path), str(output_dir))

    (tmp_path / "legs").write_text("passengerId,from,to\n1,uk,fr\n")
    (tmp_path / "passengers").write_text("passengerId,firstName\n1,A\n")
    with pytest.raises(loading.NoUsableFileError, match="legs lacks flightId, date"):
        run_reports()
    (tmp_path / "legs").write_text(
        f"\ufeff{LEG_HEADER}\n1,5,uk,fr,2017-1-5\nshort\n", encoding="utf-8"
    )
    with pytest.raises(loading.NoUsableFileError, match="passengers lacks lastName"):
        run_reports()
    assert sorted(path.name for path in output_dir.iterdir()) == ["legs", "quarantine"]

    (tmp_path / "passengers").write_text(
        "passengerId,firstName,lastName\n1,A,B\n2,A,B\n"
    )
    assert collect_sorted_rows(run_reports()["flyers"]) == [(1, 1, "A", "B")]
    assert collect_sorted_rows(
        traffic.flights_by_date_bucket(spark, str(output_dir), "year")
    ) == [("year", "2017", 1, 1, 1)]
    assert collect_sorted_rows(
        duplicate_profiles(spark, str(output_dir)).select("passenger_ids")
    ) == [([1, 2],)]


def test_loaders_handle_header_with_byte_order_mark_consistently(spark, tmp_path):
    headers = {"plain": LEG_HEADER, "marked": f"\ufeff{LEG_HEADER}"}
    lines = [
        line
        for name, header in headers.items()
        for line in [(name, 1, header), (name, 2, "1,5,uk,fr,2017-1-5")]
    ]
    data_dir = write_tables(tmp_path / "in", leg_file_lines=lines)
    output_dir = str(tmp_path / "out")

    assert collect_sorted_rows(
        loading.file_header_check(spark, data_dir)
        .filter("accepted")
        .select("file_name")
    ) == [("plain",)]
    assert collect_sorted_rows(
        loading.load_leg_files(spark, data_dir).select("file_name")
    ) == [("plain",)]
    assert collect_sorted_rows(
        stream_leg_files(spark, data_dir).select("file_name", "n_accepted")
    ) == [("marked", 0), ("plain", 1)]
    reports = collect_sorted_rows(
        report_runs.travel_reports_from_files(spark, data_dir, output_dir)
    )
    assert reports == [
        ("months", 1, None, 1, None, None),
        ("runs", 1, None, 0, None, None),
    ]
    assert (
        collect_sorted_rows(
            report_runs.travel_reports_from_files(spark, "absent", output_dir)
        )
        == reports
    )
