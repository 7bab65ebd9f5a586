"""Tests for the five reports on small, hand-verifiable inputs, including report persistence and reuse."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from legwork.functions.dates import DATE_GRAINS
from legwork.plans import reports
from legwork.plans.legs import find_companions
from legwork.plans.report_runs import RunAbortedError
from legwork.plans.reports import ReportSettings, TravelReports
from legwork.plans.requests import get_or_compute_reports
from legwork.sources.tables import SchemaError
from tests.support import (
    get_file_mtimes,
    create_legs_df,
    collect_sorted_rows,
    read_report_lines,
    create_table_df,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

THREE_LEGS = [
    (1, 1, "sp", "fr", "2021-01-15"),
    (2, 2, "sp", "uk", "2021-01-20"),
    (3, 3, "sp", "it", "2021-02-10"),
]


def make_shared_legs(passengers, *flight_dates, first_flight=1):
    """Build leg rows in which all ``passengers`` share one flight per entry in ``flight_dates``."""
    return [
        (passenger_id, flight_id, "sp", "it", day)
        for flight_id, day in enumerate(flight_dates, first_flight)
        for passenger_id in passengers
    ]


def run_and_read_report(job, spark, base_dir, legs, passengers=(), **job_kwargs):
    data_dir = write_tables(base_dir / "in", flight_legs=legs, passengers=passengers)
    job(spark, data_dir, str(base_dir / "out"), **job_kwargs)
    [report_dir] = base_dir.glob("out/*/v*")
    return read_report_lines(report_dir)


def test_flights_per_month(spark, tmp_path):
    lines = run_and_read_report(
        reports.flights_per_month_report, spark, tmp_path, THREE_LEGS
    )
    assert lines == ["Month;Number of Flights", "1;2", "2;1"]


def test_frequent_flyers_excludes_passengers_without_profile(spark, tmp_path):
    legs = THREE_LEGS + make_shared_legs(
        [1], "2021-02-15", "2021-03-15", "2021-04-15", first_flight=4
    )
    profiles = [(1, "John", "Doe"), (2, "Jane", "Smith")]
    lines = run_and_read_report(
        reports.frequent_flyers_report, spark, tmp_path, legs, profiles
    )
    assert lines == [
        "passengerId;Number of Flights;firstName;lastName",
        "1;4;John;Doe",
        "2;1;Jane;Smith",
    ]


def test_longest_run(spark, tmp_path):
    legs = [
        (1, 101, "uk", "fr", "2024-01-01"),
        (1, 102, "fr", "gr", "2024-01-02"),
        (1, 103, "gr", "sp", "2024-01-03"),
        (1, 104, "sp", "gr", "2024-01-04"),
        (2, 105, "uk", "fr", "2024-01-01"),
        (2, 106, "fr", "uk", "2024-01-02"),
        (3, 107, "fr", None, "2024-01-01"),
    ]
    lines = run_and_read_report(reports.longest_run_report, spark, tmp_path, legs)
    assert lines == ["Passenger ID;Longest Run", "1;3", "3;1", "2;0"]


def test_flown_together(spark, tmp_path):
    legs = make_shared_legs([1, 2, 3], "2021-01-15", "2021-01-20") + make_shared_legs(
        [1, 2], *["2021-02-10"] * 2, first_flight=3
    )
    legs += make_shared_legs([3], "2021-04-15", first_flight=10) + make_shared_legs(
        [9, 8], *["2021-05-01"] * 5, first_flight=20
    )
    lines = run_and_read_report(reports.flown_together_report, spark, tmp_path, legs)
    assert lines == [
        "Passenger1 ID;Passenger2 ID;Number of flights together",
        "8;9;5",
        "1;2;4",
    ]


def test_flown_together_in_date_range(spark, tmp_path):
    legs = make_shared_legs([1, 2, 3], "2021-01-15", "2021-01-20")
    legs += make_shared_legs(
        [1, 2], "2021-01-30", "2021-01-31", "2021-04-15", first_flight=3
    )
    job_kwargs = {"more_than": 3, "since": date(2021, 1, 1), "until": date(2021, 2, 1)}
    lines = run_and_read_report(
        reports.flown_together_in_range_report, spark, tmp_path, legs, **job_kwargs
    )
    assert lines == [
        "Passenger1 ID;Passenger2 ID;Number of flights together;From;To",
        "1;2;4;2021-01-15;2021-01-31",
    ]


def test_date_grain_determines_whether_counts_aggregate_across_years(spark):
    legs_df = create_legs_df(spark, make_shared_legs([1, 2], "2017-01-05", "2018-1-6"))
    assert collect_sorted_rows(reports.count_by_date(legs_df)) == [(1, 4)]
    assert collect_sorted_rows(reports.count_by_date(legs_df, distinct=True)) == [
        (1, 2)
    ]
    assert collect_sorted_rows(reports.count_by_date(legs_df, F.year, "year")) == [
        (2017, 2),
        (2018, 2),
    ]
    assert collect_sorted_rows(
        reports.count_by_date(legs_df, DATE_GRAINS["year_month"])
    ) == [("2017-01", 2), ("2018-01", 2)]


def test_top_flyers_breaks_ties_by_lowest_id_and_limits_before_profile_join(spark):
    legs_df = create_legs_df(spark, make_shared_legs([4, 3, 2, 1], "2021-01-01"))
    profiles_df = create_table_df(
        spark, "passengers", [(passenger_id, "A", "B") for passenger_id in (2, 3, 4)]
    )
    assert collect_sorted_rows(
        reports.get_top_flyer_profiles(legs_df, profiles_df, top=2)
    ) == [(2, 1, "A", "B")]


@pytest.mark.parametrize(("home_flight", "longest"), [(2, 2), (9, 4)])
def test_same_day_legs_are_ordered_by_flight_id(spark, home_flight, longest):
    routes = [(3, "it", "us"), (home_flight, "de", "sp"), (1, "fr", "gr")]
    legs_df = create_legs_df(spark, [(1, *route, "2021-01-01") for route in routes])
    assert (
        reports.runs_away_from_home(legs_df, home="sp").first().longest_run == longest
    )


def test_pair_threshold_ignores_duplicate_legs_and_null_flight_ids(spark):
    legs = make_shared_legs([1, 2], *["2021-01-01"] * 3) * 2 + [
        (passenger_id, None, "sp", "it", "2021-01-01") for passenger_id in (1, 2)
    ]
    assert (
        collect_sorted_rows(find_companions(create_legs_df(spark, legs), more_than=3))
        == []
    )
    assert collect_sorted_rows(
        find_companions(create_legs_df(spark, legs), more_than=2)
    ) == [(1, 2, 3)]


def test_date_range_is_inclusive_and_uses_earliest_date_per_flight(spark):
    legs = make_shared_legs([1, 2], "2016-12-31", "2017-1-1", "2017-2-1", "2017-02-02")
    legs += make_shared_legs(
        [3, 4], "2017-1-5", "2017-01-20", first_flight=8
    ) + make_shared_legs([5], "2017-01-19", first_flight=9)
    pairs_df = reports.find_companions_in_range(
        create_legs_df(spark, legs), 1, date(2017, 1, 1), date(2017, 2, 1)
    )
    assert collect_sorted_rows(pairs_df) == [
        (1, 2, 2, date(2017, 1, 1), date(2017, 2, 1)),
        (3, 4, 2, date(2017, 1, 5), date(2017, 1, 19)),
    ]


def test_invalid_schema_raises_error_listing_all_mismatches(spark, tmp_path):
    legs_df = (
        create_legs_df(spark, THREE_LEGS)
        .drop("to_country")
        .withColumn("flight_id", F.col("flight_id").cast("string"))
    )
    legs_df.write.parquet(str(tmp_path / "flight_legs.parquet"))
    with pytest.raises(
        SchemaError,
        match="flight_id is string, not bigint; column to_country is missing",
    ):
        reports.flights_per_month_report(spark, str(tmp_path))


def test_stored_report_is_reused_without_input_only_for_same_parameters(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", flight_legs=THREE_LEGS)
    output_dir = str(tmp_path / "out")
    first_run_rows = collect_sorted_rows(
        reports.longest_run_report(spark, data_dir, output_dir)
    )
    assert (
        collect_sorted_rows(
            reports.longest_run_report(spark, str(tmp_path / "absent"), output_dir)
        )
        == first_run_rows
    )
    assert collect_sorted_rows(
        reports.longest_run_report(spark, data_dir, output_dir, home="sp")
    ) == [(1, 0), (2, 0), (3, 0)]


def test_restart_reuses_completed_reports_and_recomputes_aborted_report(
    spark, tmp_path
):
    legs = THREE_LEGS + make_shared_legs(
        [1, 2], "2017-01-01", "2017-01-02", first_flight=7
    )
    data_dir = write_tables(
        tmp_path / "in", flight_legs=legs, passengers=[(1, "A", "B")]
    )
    travel_reports = TravelReports.of_tables(
        spark, data_dir, str(tmp_path / "out"), ReportSettings(more_than=1)
    )

    def abort_on_runs_report(report_name, _df):
        if report_name == "runs":
            raise RunAbortedError(report_name)

    with pytest.raises(RunAbortedError):
        travel_reports.run(abort_on_runs_report)
    assert travel_reports.stored_names() == ["months", "flyers"]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    report_dfs = travel_reports.run()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "out").items()
    assert len(list(tmp_path.glob("out/months/v*"))) == 1
    assert collect_sorted_rows(report_dfs["runs"]) == [(1, 3), (2, 2), (3, 2)]
    assert collect_sorted_rows(report_dfs["pairs"]) == [(1, 2, 2)]


def test_empty_tables_produce_five_empty_reports(spark, tmp_path):
    travel_reports = TravelReports.of_tables(spark, write_tables(tmp_path))
    assert [df.count() for df in travel_reports.run().values()] == [0] * 5
    assert len(travel_reports.stored_names()) == 5


def test_subsequent_requests_reuse_stored_reports_without_writing(spark, tmp_path):
    legs_df = create_legs_df(
        spark, make_shared_legs([1, 2], "2017-01-01", "2017-01-02")
    )
    initial_requests_df = create_table_df(
        spark,
        "pair_requests",
        [(1, 1, None, None), (2, 1, None, None), (3, None, None, None)],
    )
    result_df = get_or_compute_reports(initial_requests_df, legs_df, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        (1, 1, False, 1, 2),
        (2, 1, True, 1, 2),
        (3, 3, False, 0, 0),
    ]
    [reports_dir] = tmp_path.glob("range_pairs_by_request/v*/reports")
    header = "Passenger1 ID;Passenger2 ID;Number of flights together;From;To"
    assert read_report_lines(reports_dir / "report=1_open_open") == [
        header,
        "1;2;2;2017-01-01;2017-01-02",
    ]
    assert read_report_lines(reports_dir / "report=5_open_open") == [header]
    mtimes_before = get_file_mtimes(tmp_path)
    later_requests_df = create_table_df(
        spark, "pair_requests", [(4, 1, None, None), (5, 5, None, None)]
    )
    assert collect_sorted_rows(
        get_or_compute_reports(later_requests_df, legs_df.limit(0), str(tmp_path))
    ) == [(4, 4, True, 1, 2), (5, 5, True, 0, 0)]
    assert get_file_mtimes(tmp_path) == mtimes_before
