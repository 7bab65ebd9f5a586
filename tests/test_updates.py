"""Test that updates to stored tables and reports are applied correctly and idempotently."""

from datetime import date, datetime

import pytest

from legwork.plans import quality, refresh, updates
from legwork.sources.feeds import LEG_FEED, FeedTable
from tests.support import (
    query_duckdb,
    get_file_mtimes,
    sort_rows,
    create_legs_df,
    collect_sorted_rows,
    create_table_df,
)

pytestmark = pytest.mark.side_by_side

NOON = datetime(2018, 7, 1, 12)


@pytest.mark.parametrize(
    "job",
    [
        updates.merge_leg_updates,
        updates.merge_passenger_updates,
        quality.clean_legs_store,
    ],
)
def test_job_is_idempotent(spark, odd_tables, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, odd_tables, str(tmp_path)))
    assert collect_sorted_rows(job(spark, odd_tables, str(tmp_path))) == first_run_rows


def test_monthly_counts_refresh_is_idempotent(spark, odd_tables, tmp_path):
    first_run_rows = collect_sorted_rows(
        refresh.refresh_monthly_counts(spark, odd_tables, str(tmp_path))
    )
    second_run_rows = collect_sorted_rows(
        refresh.refresh_monthly_counts(spark, odd_tables, str(tmp_path))
    )
    assert second_run_rows == [
        (month, n_after, n_after) for month, _, n_after in first_run_rows if n_after
    ]


def test_pair_report_refresh_matches_full_recompute_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    expected = query_duckdb(
        odd_tables,
        """SELECT a.passenger_id, b.passenger_id, count(DISTINCT flight_id) AS n
           FROM merged_legs a JOIN merged_legs b USING (flight_id)
           WHERE a.passenger_id < b.passenger_id GROUP BY 1, 2 HAVING n > 3""",
    )
    assert (
        collect_sorted_rows(
            refresh.refresh_flown_together(spark, odd_tables, str(tmp_path))
        )
        != []
    )
    assert (
        collect_sorted_rows(
            refresh.refresh_flown_together(spark, odd_tables, str(tmp_path))
        )
        == []
    )
    assert collect_sorted_rows(
        refresh.IncrementalPairReport(spark, str(tmp_path)).table.read()
    ) == sort_rows(expected)


def test_report_refresh_includes_updates_already_applied_to_legs_table(spark, tmp_path):
    initial_legs_df = create_legs_df(
        spark, [(1, 1, "de", "fr", "2017-1-5"), (2, 1, "de", "fr", "2017-1-5")]
    )
    legs_table = updates.get_or_create_legs_table(initial_legs_df, str(tmp_path))
    runs_report = refresh.IncrementalRunReport(spark, str(tmp_path))
    empty_updates_df = create_table_df(spark, "leg_updates", [])
    assert collect_sorted_rows(runs_report.refresh(legs_table, empty_updates_df)) == []
    missed_updates = [
        (1, NOON, "cancel", 1, 1, None, None, None),
        (2, NOON, "put", 2, 2, "fr", "it", "2017-1-6"),
    ]
    legs_table.apply(create_table_df(spark, "leg_updates", missed_updates))
    assert collect_sorted_rows(runs_report.refresh(legs_table, empty_updates_df)) == [
        (1, 2, None),
        (2, 2, 3),
    ]
    assert collect_sorted_rows(runs_report.table.read()) == [(2, 3)]


def test_out_of_order_upsert_does_not_restore_cancelled_leg(spark, tmp_path):
    legs_table = FeedTable(spark, str(tmp_path), LEG_FEED)
    legs_table.start_with(
        create_legs_df(
            spark, [(1, 1, "uk", "fr", "2017-1-5"), (2, 1, "uk", "fr", "2017-1-5")]
        )
    )
    legs_table.apply(
        create_table_df(
            spark, "leg_updates", [(9, NOON, "cancel", 1, 1, None, None, None)]
        )
    )
    legs_table.apply(
        create_table_df(
            spark, "leg_updates", [(8, NOON, "put", 1, 1, "de", "fr", "2017-1-6")]
        )
    )
    assert collect_sorted_rows(legs_table.read()) == [
        (2, 1, "uk", "fr", "2017-1-5", None)
    ]


def test_name_history_has_contiguous_validity_intervals(spark):
    erased_at = datetime(2018, 7, 2)
    profiles_df = create_table_df(spark, "passengers", [(1, "A", "B")])
    changes = [
        (7, erased_at, "erase", 1, "X", "Y"),
        (9, NOON, "put", 1, "E", "F"),
        (8, NOON, "put", 1, "C", "D"),
    ]
    assert collect_sorted_rows(
        updates.name_history(
            profiles_df, create_table_df(spark, "passenger_updates", changes * 2)
        )
    ) == [
        (1, None, None, 7, erased_at, None),
        (1, "A", "B", None, None, NOON),
        (1, "C", "D", 8, NOON, NOON),
        (1, "E", "F", 9, NOON, erased_at),
    ]


def test_cleaning_fills_missing_values_quarantines_invalid_legs_and_partitions_by_month(
    spark, tmp_path
):
    invalid_legs = [
        (None, 1, "uk", "fr", "2017-1-5"),
        (4, None, "uk", "fr", "2017-1-5"),
        (5, 9, "uk", "fr", "soon"),
    ]
    legs = [
        (1, 1, " UK", "fr", "2017-1-5"),
        (2, 1, "zz", None, ""),
        (3, 2, "fr", "zz", "2017-02-01"),
        *invalid_legs,
    ]
    store = quality.CleanLegStore(spark, str(tmp_path))
    store.load(
        create_legs_df(spark, legs),
        create_table_df(spark, "countries", [("uk", "U", "A"), ("fr", "F", "A")]),
    )

    january_df = store.read(date(2017, 1, 1), date(2017, 1, 31))
    assert collect_sorted_rows(january_df) == [
        (passenger_id, 1, "uk", "fr", date(2017, 1, 5)) for passenger_id in (1, 2)
    ]
    assert sorted(
        path.name for path in tmp_path.glob("clean_legs/v*/year=2017/month=*")
    ) == ["month=1", "month=2"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/unusable_legs/v*"))
    reasons = ["no_passenger_id", "no_flight_id", "no_day"]
    assert collect_sorted_rows(quarantined_df) == [
        (*leg, reason) for leg, reason in zip(invalid_legs, reasons)
    ]


def test_pair_report_reuses_existing_store_and_prunes_month_partitions(
    spark, small_tables, tmp_path
):
    first_run_rows = collect_sorted_rows(
        quality.flown_together_on_clean_legs(
            spark, small_tables, str(tmp_path), more_than=2
        )
    )
    # Corrupt every partition outside the report's two months, so scanning any of them would fail.
    for path in tmp_path.glob("clean_legs/v*/*/*/*.parquet"):
        if path.parts[-3:-1] not in [
            ("year=2017", "month=1"),
            ("year=2017", "month=2"),
        ]:
            path.write_text("unreadable")
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(
            quality.flown_together_on_clean_legs(
                spark, "absent", str(tmp_path), more_than=2
            )
        )
        == first_run_rows
        != []
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
