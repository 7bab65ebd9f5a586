"""Test that jobs scale linearly with a hot key on both sides of a join. A naive join would yield billions of rows per case.

All passenger names are synthetic test data.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from legwork.models.identity import MatchCandidates
from legwork.operators.similarity import find_similar_sets
from legwork.plans.circles import (
    find_top_co_travellers,
    compute_top_flyer_contact_stats,
)
from legwork.plans.estimates import estimate_contact_counts
from legwork.plans.pairs import find_longest_joint_runs
from legwork.plans.profiles import find_likely_double_bookings
from legwork.plans.updates import name_history, join_names_as_of
from legwork.session import LARGE_GROUP_SIZE
from tests.support import (
    create_legs_df,
    collect_sorted_rows,
    create_session,
    create_table_df,
)

pytestmark = pytest.mark.side_by_side

SKEW_ROW_COUNT = 50_000


def make_hot_account_legs(spark):
    return spark.range(SKEW_ROW_COUNT).selectExpr(
        "-1L", "id", "'fr'", "'de'", "'2017-01-05'"
    )


def make_hot_flight_legs(spark, also, n_flights=1, n_alone=0):
    solo_flight_exprs = [f"{(i + 1) * SKEW_ROW_COUNT} + id" for i in range(n_alone)]
    flight_ids_sql = ", ".join(
        [*(f"{-9 - i}L" for i in range(n_flights)), *solo_flight_exprs]
    )
    skewed_legs_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", f"explode(array({flight_ids_sql}))", "'fr'", "'de'", "'2017-01-05'"
    )
    return create_legs_df(
        spark, [(*leg_key, None, None, None) for leg_key in also]
    ).union(skewed_legs_df)


def make_hot_account_names(spark):
    return spark.range(SKEW_ROW_COUNT).selectExpr("-1L", "'Ann'", "md5(string(id))")


def test_double_bookings_with_hot_account(spark):
    similar_names_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", "'Anna'", "md5(string(id))"
    )
    profiles_df = (
        create_table_df(spark, "passengers", [])
        .union(make_hot_account_names(spark))
        .union(similar_names_df)
    )
    regular_legs_df = create_legs_df(
        spark, [(*leg_key, None, None, None) for leg_key in [(7, 1), (7, 2), (8, -5)]]
    )
    assert collect_sorted_rows(
        find_likely_double_bookings(
            regular_legs_df.union(make_hot_account_legs(spark)), profiles_df
        )
    ) == [(-1, 7, 1, 2)]


def test_double_bookings_with_common_name(spark):
    profiles_df = create_table_df(spark, "passengers", []).union(
        spark.range(SKEW_ROW_COUNT).selectExpr("id", "'Ann'", "'Lee'")
    )
    solo_legs_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", "id", "'fr'", "'de'", "'2017-01-05'"
    )
    legs_df = create_legs_df(spark, [(7, 8, None, None, None)]).union(solo_legs_df)
    assert collect_sorted_rows(find_likely_double_bookings(legs_df, profiles_df)) == [
        (7, 8, 0, 1)
    ]


def test_match_evidence_treats_hot_account_like_any_other_id(spark):
    matching_names_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", "'Ann'", "md5(string(id))"
    )
    profiles_df = (
        create_table_df(spark, "passengers", [])
        .union(make_hot_account_names(spark))
        .union(matching_names_df)
    )
    legs_df = create_legs_df(
        spark, [(7, flight_id, "fr", "de", "2017-01-05") for flight_id in range(5)]
    )
    match_candidates = MatchCandidates(
        legs_df.union(make_hot_account_legs(spark)), profiles_df
    )
    evidence_df = match_candidates.with_evidence(
        match_candidates.candidates(most_sharers=1)
    )
    counts_df = evidence_df.groupBy(F.col("same_flight") > 0, "n_name_pairs").count()
    assert collect_sorted_rows(counts_df) == [
        (False, SKEW_ROW_COUNT, SKEW_ROW_COUNT - 1),
        (True, SKEW_ROW_COUNT, 1),
    ]


def test_joint_runs_with_many_routes_for_one_account_and_flight_id(spark):
    hot_account_legs_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "-1L", "-9L", "string(id)", "'de'", "'2017-01-05'"
    )
    single_route_legs_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", "-9L", "string(id)", "'de'", "'2017-01-05'"
    )
    second_flight_df = create_legs_df(
        spark, [(passenger_id, 1, "de", "it", "2017-01-06") for passenger_id in (-1, 7)]
    )
    legs_df = second_flight_df.union(hot_account_legs_df).union(single_route_legs_df)
    assert collect_sorted_rows(
        find_longest_joint_runs(legs_df, more_than=1, home="uk")
    ) == [(-1, 7, 2, 3)]


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_top_co_travellers_with_hot_flights(spark, n):
    legs_df = make_hot_flight_legs(
        spark, also=[(70, 1), (80, 1)], n_flights=n, n_alone=1
    )
    co_travellers_df = find_top_co_travellers(legs_df, top=2).filter(
        F.col("passenger_id").isin(0, 70)
    )
    assert collect_sorted_rows(co_travellers_df) == [
        (0, 1, 1, n),
        (0, 2, 2, n),
        (70, 1, 80, n + 1),
        (70, 2, 0, n),
    ]


def test_top_co_travellers_with_hot_flights_and_overlapping_large_groups(spark):
    overlapping_legs_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", "explode(array(id % 250, 250 + id DIV 250))", "'fr'", "'de'", "''"
    )
    legs_df = make_hot_flight_legs(
        create_session(spark, {LARGE_GROUP_SIZE.setting: 100}), also=[], n_flights=2
    ).union(overlapping_legs_df)
    co_travellers_df = find_top_co_travellers(legs_df, top=2).filter(
        F.col("passenger_id").isin(0, 777)
    )
    assert collect_sorted_rows(co_travellers_df) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (777, 1, 27, 3),
        (777, 2, 277, 3),
    ]


@pytest.mark.parametrize("n", [2, 3, 5])
def test_similar_travellers_with_hot_flights(spark, n):
    legs_df = make_hot_flight_legs(
        spark,
        [
            (passenger_id, flight_id)
            for passenger_id in (70, 80)
            for flight_id in range(4)
        ],
        n_flights=n,
        n_alone=2,
    )
    assert collect_sorted_rows(
        find_similar_sets(legs_df, "passenger_id", "flight_id", 0.6, 4)
    ) == [(70, 80, n + 4, (n + 4) / (n + 8))]


def test_top_flyer_contact_stats_with_hot_flight(spark):
    legs_df = make_hot_flight_legs(spark, also=[(70, 1), (80, 1), (-1, 1), (70, 2)])
    contact_stats_df = compute_top_flyer_contact_stats(
        legs_df, top=SKEW_ROW_COUNT, more_than=1
    ).filter(F.col("passenger_id").isin(0, 70))
    assert collect_sorted_rows(contact_stats_df) == [
        (0, 4, 1, 1, SKEW_ROW_COUNT - 1, 0, 0),
        (70, 1, 3, 3, SKEW_ROW_COUNT, 1, 2),
    ]


def test_contact_count_estimates_with_hot_flight(spark):
    legs_df = make_hot_flight_legs(spark, also=[(-2, 2), (-1, 1), (1, 1)])
    approx_passenger_count = pytest.approx(SKEW_ROW_COUNT, rel=0.05)
    estimates_df = estimate_contact_counts(legs_df).filter(F.col("passenger_id") < 2)
    assert collect_sorted_rows(estimates_df) == [
        (-2, 1, 0),
        (-1, 1, 1),
        (0, 1, approx_passenger_count),
        (1, 2, approx_passenger_count),
    ]


def test_as_of_name_join_with_many_versions_and_flights_for_one_account(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2017-01-04' + id * INTERVAL 1 MINUTE"
    name_updates_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "id", timestamp_expr, "'put'", "-1L", "'Ann'", "string(id)"
    )
    history_df = name_history(
        create_table_df(spark, "passengers", []),
        create_table_df(spark, "passenger_updates", []).union(name_updates_df),
    )
    joined_df = join_names_as_of(
        create_legs_df(spark, []).union(make_hot_account_legs(spark)), history_df
    )
    assert collect_sorted_rows(
        joined_df.groupBy("flight_day", "last_name").count()
    ) == [(date(2017, 1, 5), "1439", SKEW_ROW_COUNT)]
