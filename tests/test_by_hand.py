"""Test jobs against hand-computed results on small inputs, covering ties, date boundaries and nulls."""

from datetime import date, timedelta

import pytest

from legwork.plans import contacts, itineraries, pairs, quality, traffic
from tests.support import sort_rows, collect_sorted_rows, write_tables

pytestmark = pytest.mark.side_by_side

COUNTRIES = [
    ("uk", "U", "North"),
    ("fr", "F", "South"),
    ("it", "I", "South"),
    ("de", "D", "North"),
]
JANUARY, FEBRUARY, APRIL = (date(2017, month, 1) for month in (1, 2, 4))


def day(day_num):
    """Convert a day number to a date, where day 1 is 2017-01-01."""
    return date(2016, 12, 31) + timedelta(days=day_num)


def leg(passenger_id, flight_id, day_num, origin="fr", destination="de"):
    return (
        passenger_id,
        flight_id,
        origin,
        destination,
        None if day_num is None else str(day(day_num)),
    )


def make_shared_legs(passenger_ids, days_by_flight):
    return [
        leg(passenger_id, flight_id, day_num)
        for passenger_id in passenger_ids
        for flight_id, day_num in days_by_flight.items()
    ]


def make_connected_legs(passenger_id, *stops):
    """Build consecutive legs through ``stops``, with flight n on day n, starting at 1."""
    return [
        leg(passenger_id, leg_num, leg_num, *route)
        for leg_num, route in enumerate(zip(stops, stops[1:]), start=1)
    ]


def run(job, spark, data_dir, legs, **tables):
    return collect_sorted_rows(
        job(
            spark,
            write_tables(data_dir, flight_legs=legs, countries=COUNTRIES, **tables),
        )
    )


def test_sliding_window_spans_32_days_and_breaks_ties_by_earliest_start(
    spark, tmp_path
):
    legs = make_shared_legs([1, 2], dict(enumerate([1, 2, 3, 4, 5, 32, 33]))) * 2
    legs += make_shared_legs(
        [3, 4], dict(enumerate([1, 2, 3, 4, 5, 33, None], start=10))
    )
    legs += make_shared_legs([5, 6], dict(enumerate([1, 2, 3, 4, 5, 40], start=20))) + [
        leg(7, 25, 6)
    ]
    expected = [(1, 2, 6, day(1), day(32)), (5, 6, 6, day(1), day(6))]
    assert run(pairs.pairs_in_any_window, spark, tmp_path, legs) == expected


def test_unshared_flight_ends_streak(spark, tmp_path):
    legs = make_shared_legs(
        [1, 2], {flight_id: flight_id for flight_id in (1, 2, 3, 4, 6, 7, 8, 9)}
    ) + [leg(1, 5, 5), leg(2, 50, None)]
    legs += make_shared_legs([3, 4], {11: 1, 12: 2, 14: 2, 15: 3}) + [leg(4, 13, 2)]
    assert run(pairs.pair_flight_streaks, spark, tmp_path, legs) == [(1, 2, 4, 1, 4)]


def test_companion_turnover_at_period_boundaries(spark, tmp_path):
    def make_legs_on_dates(passenger_ids, *dates):
        return [
            (passenger_id, 100 * passenger_ids[0] + index, "fr", "de", date_str)
            for passenger_id in passenger_ids
            for index, date_str in enumerate(dates)
        ]

    legs = make_legs_on_dates(
        [1, 2], *["2016-07-01"] * 4, *["2018-06-30"] * 4
    ) + make_legs_on_dates([3, 4], *["2017-06-30"] * 4, "2017-07-01")
    legs += make_legs_on_dates(
        [5, 6], *["2017-7-1"] * 4, "2016-06-30", "2018-07-01"
    ) + make_legs_on_dates([7, 8], *["2017-06-30", "2017-07-01"] * 3)
    expected = [(1, 2, 4, 4, "kept"), (3, 4, 4, 1, "lost"), (5, 6, 0, 4, "new")]
    assert run(pairs.companion_turnover, spark, tmp_path, legs) == expected


def test_affinity_counts_distinct_flights_and_ignores_null_ids(spark, tmp_path):
    legs = make_shared_legs([1, 2], dict.fromkeys(range(4))) * 2 + make_shared_legs(
        [2], dict.fromkeys(range(4, 8))
    )
    legs += make_shared_legs([3], dict.fromkeys([0, 1, 2, 8, 9])) + [
        leg(None, 20, 1),
        leg(1, None, 1),
    ]
    assert run(pairs.pair_affinity, spark, tmp_path, legs) == [
        (1, 2, 4, 4, 8, 0.5, 1.25)
    ]


def test_contacts_match_on_flight_and_date_within_15_days(spark, tmp_path):
    legs = make_shared_legs([1, 2], {1: 9, 2: 10, 3: 24, 4: 25}) * 2 + [
        leg(3, 2, 11),
        leg(None, 2, 10),
    ]
    watchlist = [
        (1, day(10)),
        (1, day(10)),
        (1, day(25)),
        (2, None),
        (None, day(10)),
        (9, day(10)),
    ]
    assert run(
        contacts.watched_contacts, spark, tmp_path, legs, watched_passengers=watchlist
    ) == [
        (1, day(10), 2, 2, day(10), day(24)),
        (1, day(25), 2, 1, day(25), day(25)),
    ]


def test_contact_chains_follow_up_to_three_hops_on_increasing_dates(spark, tmp_path):
    contact_events = [
        (1, 9, 10),
        (1, 2, 11),
        (2, 8, 11),
        (2, 3, 12),
        (3, 4, 13),
        (4, 5, 14),
    ]
    contact_events += [(1, 6, 24), (2, 6, 24), (1, 7, 25)]
    legs = [
        leg(passenger_id, flight_id, day_num)
        for flight_id, (*passenger_ids, day_num) in enumerate(contact_events)
        for passenger_id in passenger_ids
    ]
    actual = run(
        contacts.contact_chains,
        spark,
        tmp_path,
        legs,
        watched_passengers=[(1, day(10)), (7, None)],
    )
    assert actual == [
        (1, day(10), 0),
        (2, day(11), 1),
        (3, day(12), 2),
        (4, day(13), 3),
        (6, day(24), 1),
    ]


def test_round_trips_end_at_home_or_at_next_home_departure(spark, tmp_path):
    routes = [("it", "fr"), ("uk", "fr"), ("fr", None), ("de", "uk")]
    routes += [("it", "fr"), ("uk", "uk"), ("uk", "it"), ("uk", "UK")]
    legs = [
        leg(1, leg_num, leg_num, *route)
        for leg_num, route in enumerate(routes, start=1)
    ] * 2
    assert run(itineraries.round_trips_from_home, spark, tmp_path, legs) == [
        (1, 1, day(2), day(4), 3, 2),
        (1, 2, day(6), day(6), 1, 0),
        (1, 3, day(7), None, 1, 1),
        (1, 4, day(8), None, 1, 1),
    ]


def test_stay_lengths_require_connected_legs_and_use_lower_median(spark, tmp_path):
    legs = [
        leg(1, 1, 1, "uk", "fr"),
        leg(1, 2, 1, "fr", "fr"),
        leg(1, 3, 3, "fr", None),
        leg(1, 4, 4, None, "it"),
    ]
    legs += [
        leg(2, 1, 1, "uk", "fr"),
        leg(2, 5, 5, "fr", "fr"),
        leg(2, 6, 15, "fr", "it"),
        leg(2, 7, 16, "IT", "uk"),
    ]
    assert run(itineraries.country_stay_lengths, spark, tmp_path, legs * 2) == [
        ("fr", 4, 2, 4.0, 2, 10, 10)
    ]


def test_common_paths_count_overlaps_and_require_four_passengers(spark, tmp_path):
    legs = make_connected_legs(1, *["uk", "fr"] * 3) + [
        row
        for passenger_id in (2, 3, 4)
        for row in make_connected_legs(passenger_id, *["uk", "fr"] * 2)
    ]
    legs += [
        row
        for passenger_id in range(5, 9)
        for row in make_connected_legs(passenger_id, "uk", "fr", "de", None)
    ]
    legs += [
        row
        for passenger_id in range(10, 13)
        for row in make_connected_legs(passenger_id, "it", "fr", "de", "uk")
    ]
    assert run(itineraries.common_country_paths, spark, tmp_path, legs) == [
        ("uk", "fr", "uk", "fr", 4, 5)
    ]


def test_transfers_are_at_most_one_day_apart(spark, tmp_path):
    legs = [leg(passenger_id, 1, 1, "uk", "fr") for passenger_id in range(1, 6)] + [
        leg(6, 1, 1, "uk", None),
        leg(6, 2, 1, None, "de"),
    ]
    legs += [
        leg(1, 2, 1),
        leg(1, 2, 1),
        leg(2, 2, 2),
        leg(3, 2, 3),
        leg(4, 2, 1, "FR"),
        leg(5, 1, 2),
    ]
    assert run(itineraries.flight_transfers, spark, tmp_path, legs) == [
        (1, 2, "fr", 2, 1)
    ]


def test_travel_summary_includes_passenger_ids_from_either_table(spark, tmp_path):
    legs = make_connected_legs(1, "uk", "fr", "de", "it", None) + make_shared_legs(
        [2], {1: 1, 2: 2, 3: 3, 4: 9}
    )
    legs += [leg(3, 1, None), leg(None, 1, 1)]
    profiles = [(1, "A", "B"), (1, "C", "D"), (4, None, None), (None, "E", "F")]
    assert run(
        itineraries.passenger_travel_summary, spark, tmp_path, legs, passengers=profiles
    ) == [
        (1, True, 4, day(1), day(4), 4, 3, 1),
        (2, False, 4, day(1), day(9), 2, 2, 1),
        (3, False, 0, None, None, 0, 0, 0),
        (4, True, 0, None, None, 0, 0, 0),
    ]


def test_longest_run_breaks_ties_by_earliest_start(spark, tmp_path):
    legs = (
        make_connected_legs(1, "it", "fr", "it", "de", "uk", "es", "pt", "gr") * 2
        + make_connected_legs(2, "uk", "fr")
        + make_connected_legs(3, None, None)
    )
    expected = [
        (1, 3, day(1), day(3), 3, ["it", "fr", "de"]),
        (3, 0, day(1), day(1), 1, []),
    ]
    assert run(itineraries.longest_run_details, spark, tmp_path, legs) == expected


def test_home_country_is_first_non_null_origin(spark, tmp_path):
    legs = [
        leg(1, 1, 1, None, "it"),
        leg(1, 2, 1, None, "es"),
        leg(1, 3, 1, None, "pt"),
    ]
    legs += [leg(1, 4, 1, "fr", "de"), leg(1, 5, 2, "de", "uk")]
    legs += make_connected_legs(2, "de", "fr", "de") + make_connected_legs(
        3, None, "fr"
    )
    assert run(itineraries.longest_run_own_home, spark, tmp_path, legs) == [
        (1, "fr", 3),
        (2, "de", 0),
    ]


def test_rollup_counts_distinct_values_at_each_level(spark, tmp_path):
    legs = [leg(1, 1, 1, "uk", "fr")] * 2 + [
        leg(1, 1, 31, "de", "it"),
        leg(None, 2, 32, "UK", None),
        leg(1, None, 1),
    ]
    assert run(traffic.route_traffic_rollup, spark, tmp_path, legs) == [
        (JANUARY, "all", "*", "*", 3, 1, 1),
        (JANUARY, "area", "North", "South", 3, 1, 1),
        (JANUARY, "route", "de", "it", 1, 1, 1),
        (JANUARY, "route", "uk", "fr", 2, 1, 1),
        (FEBRUARY, "all", "*", "*", 1, 1, 0),
        (FEBRUARY, "area", "?", "?", 1, 1, 0),
        (FEBRUARY, "route", "?", "?", 1, 1, 0),
    ]


def test_manifests_keep_undated_passengers_and_empty_flights(spark, tmp_path):
    legs = [
        leg(3, 1, 5),
        leg(3, 1, 5),
        leg(2, 1, None),
        leg(None, 1, 4),
        leg(None, 2, None),
        leg(1, None, 1),
    ]
    assert run(traffic.flight_manifests, spark, tmp_path, legs) == [
        (1, day(4), 4, 2, [2, 3]),
        (2, None, 1, 0, []),
    ]


def test_previous_rank_requires_top_100_in_preceding_month(spark, tmp_path):
    legs = (
        make_shared_legs(range(1, 102), {1: 31})
        + make_shared_legs([101, 101, 100], {2: 32})
        + [leg(100, 3, 91), leg(5, None, 91)]
    )
    expected = [(JANUARY, rank, rank, 1, None) for rank in range(1, 101)]
    expected += [
        (FEBRUARY, 1, 101, 2, None),
        (FEBRUARY, 2, 100, 1, 100),
        (APRIL, 1, 100, 1, None),
    ]
    assert run(traffic.monthly_frequent_flyers, spark, tmp_path, legs) == expected


def test_daily_presence_uses_last_leg_of_each_day(spark, tmp_path):
    legs = [
        (1, 1, "uk", "fr", "2015-1-1"),
        (1, 2, "fr", None, "2016-07-03"),
        leg(2, 4, 1, "de", "it"),
        leg(2, 3, 1),
    ]
    legs += [
        leg(2, 5, 2, "it", "IT"),
        (3, 6, "fr", "uk", "2018-06-30"),
        (3, 7, "uk", "fr", "2018-07-01"),
    ]
    rows = run(traffic.passengers_present_per_day, spark, tmp_path, legs * 2)
    assert len(rows) == 4 * 730
    expected = [("fr", date(2016, 7, 1), 1), ("fr", date(2016, 7, 2), 1)]
    expected += [("it", day(1), 1), ("uk", date(2018, 6, 30), 1)]
    assert [row for row in rows if row[2] != 0] == expected


def test_rolling_windows_span_7_and_30_days(spark, tmp_path):
    legs = [leg(1, 1, 1)] * 7 + [
        leg(1, 2, 2),
        leg(None, 1, 1),
        (2, 3, "fr", "de", "2016-06-02"),
    ]
    metrics_by_date = {
        row[0]: row[1:]
        for row in run(traffic.rolling_active_passengers, spark, tmp_path, legs)
    }
    assert len(metrics_by_date) == 730
    assert [metrics_by_date[date(2016, 7, day_num)] for day_num in (1, 2)] == [
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]
    expected = [
        (7, 1, 1, 1),
        (0, 8 / 7, 0, 1),
        (0, 1 / 7, 0, 1),
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]
    assert [metrics_by_date[day(day_num)] for day_num in (1, 7, 8, 31, 32)] == expected


def test_cohort_retention_uses_calendar_months(spark, tmp_path):
    legs = [
        leg(1, 1, 0),
        leg(2, 1, 0),
        leg(1, 2, 1),
        leg(1, 3, 31),
        leg(2, 4, 91),
        leg(3, 5, 1),
        leg(3, None, 0),
    ]
    december = date(2016, 12, 1)
    expected = [
        (december, 0, 2, 2, 1),
        (december, 1, 1, 2, 0.5),
        (december, 4, 1, 2, 0.5),
        (JANUARY, 0, 1, 1, 1),
    ]
    assert run(traffic.flyer_cohort_retention, spark, tmp_path, legs) == expected


def test_earliest_arrival_requires_connections_on_a_later_day(spark, tmp_path):
    flights = [(0, "uk", "it"), (1, "uk", "fr"), (1, "fr", "de"), (2, "fr", "de")]
    flights += [(3, "de", "it"), (3, "fr", "it"), (9, "uk", "de")]
    legs = [leg(None, 1, *flight) for flight in flights] + [
        leg(1, None, 1, "it", "uk"),
        leg(1, 1, 5, "it", "UK"),
    ]
    assert run(traffic.country_earliest_arrival, spark, tmp_path, legs) == [
        ("de", "it", day(3), 1),
        ("fr", "de", day(1), 1),
        ("fr", "it", day(3), 1),
        ("uk", "de", day(2), 2),
        ("uk", "fr", day(1), 1),
        ("uk", "it", day(3), 2),
    ]


def test_row_can_fail_multiple_quality_rules(spark, tmp_path):
    legs = [(None, 1, None, None, None)] * 3 + [
        (2, 1, "fr", "fr", "2017-2-30"),
        (1, 1, "UK", "fr", "2017-1-5"),
    ]
    failure_counts = {
        "null_passenger": 3,
        "null_flight": 0,
        "bad_date": 4,
        "unknown_from": 4,
        "unknown_to": 3,
    }
    failure_counts |= {"same_country": 1, "no_profile": 1, "repeated_row": 2}
    audit = run(
        quality.leg_quality_audit,
        spark,
        tmp_path,
        legs,
        passengers=[(1, "A", "B")] * 2 + [(None, "C", "D")],
    )
    assert audit == sort_rows(
        (rule, n_failed, 5) for rule, n_failed in failure_counts.items()
    )


def test_main_flight_variant_is_chosen_by_row_count_then_earliest_date(spark, tmp_path):
    legs = [
        leg(1, 1, 1),
        leg(2, 1, 2),
        leg(None, 1, 2),
        leg(1, 2, 2, "de"),
        leg(1, 2, 1, "it"),
        leg(1, 2, 1, "IT"),
    ]
    legs += [leg(1, 3, 1), (2, 3, "fr", "de", "2017-1-1"), leg(1, 3, 2, None)]
    assert run(quality.flight_conflicts, spark, tmp_path, legs) == [
        (1, day(1), "fr", "de", 1, 1, False),
        (1, day(2), "fr", "de", 2, 1, True),
        (2, day(1), "IT", "de", 1, 1, True),
        (2, day(1), "it", "de", 1, 1, False),
        (2, day(2), "de", "de", 1, 1, False),
    ]


def test_column_profile_compares_exact_values_and_counts_code_points(spark, tmp_path):
    legs = [
        (1, None, "uk", None, ""),
        (1, 2, "uk ", None, "  "),
        (None, 3, "UK", None, "\t"),
    ]
    profiles = [(1, "😀", "é"), (1, None, "é")]
    assert run(
        quality.input_column_profile, spark, tmp_path, legs, passengers=profiles
    ) == [
        ("flight_legs", "flight_date", "string", 3, 0, 3, 2, 2),
        ("flight_legs", "flight_id", "bigint", 3, 1, 2, 0, None),
        ("flight_legs", "from_country", "string", 3, 0, 3, 0, 3),
        ("flight_legs", "passenger_id", "bigint", 3, 1, 1, 0, None),
        ("flight_legs", "to_country", "string", 3, 3, 0, 0, None),
        ("passengers", "first_name", "string", 2, 1, 1, 0, 1),
        ("passengers", "last_name", "string", 2, 0, 2, 0, 2),
        ("passengers", "passenger_id", "bigint", 2, 0, 1, 0, None),
    ]


def test_imputed_date_counts_toward_pair_threshold(spark, tmp_path):
    legs = make_shared_legs([1, 2, 3], dict(enumerate([0, 1, 2, 3, 4, 32, 33])))
    legs += [leg(1, 9, 20), leg(2, 9, None), leg(3, 8, None)]
    assert run(quality.flown_together_on_clean_legs, spark, tmp_path, legs) == [
        (1, 2, 6, day(1), day(32))
    ]
