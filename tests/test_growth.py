"""Check that jobs shuffle their largest intermediate tables only a few times, even with auto-broadcast disabled."""

from datetime import date
from itertools import combinations

import pytest

from legwork.operators.cooccurrence import count_shared_groups, find_frequent_pairs
from legwork.operators.graphs import symmetrize_edges, compute_weighted_pagerank
from legwork.operators.itemsets import find_frequent_triples, find_maximal_itemsets
from legwork.operators.similarity import match_within_one_edit
from legwork.plans.estimates import estimate_contact_counts
from legwork.plans.pairs import find_longest_joint_runs, compute_companion_churn
from legwork.plans.refresh import IncrementalPairReport
from legwork.plans.reports import runs_away_from_home
from legwork.plans.updates import get_or_create_legs_table
from legwork.session import LARGE_GROUP_SIZE
from tests.support import (
    counting_rows,
    create_df,
    create_legs_df,
    collect_sorted_rows,
    create_session,
)

pytestmark = pytest.mark.side_by_side

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_group_legs(spark, n_groups, group_size, n_flights):
    """Return legs for passenger groups on disjoint flights, and the number of (pair, shared flight) combinations."""
    group_expr = f"id DIV {group_size * n_flights}"
    id_exprs = [f"id DIV {n_flights}", f"{group_expr} * {n_flights} + id % {n_flights}"]
    legs = spark.range(n_groups * group_size * n_flights).selectExpr(
        *id_exprs, "'fr'", "'de'", "'2017-01-05'"
    )
    return (
        create_legs_df(spark, []).union(legs),
        n_groups * group_size * (group_size - 1) // 2 * n_flights,
    )


def make_group_pairs(n_groups, group_size):
    return [
        pair
        for group in range(n_groups)
        for pair in combinations(
            range(group * group_size, group * group_size + group_size), 2
        )
    ]


def to_updates(legs, change_kind):
    metadata_exprs = [
        "1L AS update_id",
        "TIMESTAMP_NTZ '2018-07-01' AS received_at",
        f"'{change_kind}' AS change_kind",
    ]
    return legs.selectExpr(*metadata_exprs, "*")


def test_large_refresh_shuffles_shared_flights_once(spark, tmp_path):
    session = create_session(spark, NO_AUTOMATIC_BROADCAST)
    history, n_shared = make_group_legs(session, 10, 20, 40)
    legs = get_or_create_legs_table(history, str(tmp_path))
    report = IncrementalPairReport(session, str(tmp_path))
    report.start(legs)
    large_flight = create_legs_df(
        session,
        [
            (passenger_id, -1, None, None, None)
            for passenger_id in [0, 1, *range(1000, 1300)]
        ],
    )
    updates = to_updates(history.filter("flight_id % 40 < 3"), "cancel").union(
        to_updates(large_flight, "put")
    )
    with counting_rows(session, tmp_path) as metrics:
        changes = report.refresh(legs, updates)
    assert collect_sorted_rows(changes) == [
        (*pair, 40, 38 if pair == (0, 1) else 37) for pair in make_group_pairs(10, 20)
    ]
    assert metrics["shuffled"] < 2 * n_shared


def generate_scattered_legs(spark, n_legs, passenger_expr):
    """Generate legs with sequential flight IDs and pseudorandom dates and routes, a few to or from the home country."""
    route_exprs = [
        f"replace(string(pmod(xxhash64(id, {endpoint}), 30)), '29', 'uk')"
        for endpoint in (1, 2)
    ]
    day_expr = "string(date_add(DATE '2017-01-01', int(pmod(xxhash64(id), 40))))"
    return create_legs_df(spark, []).union(
        spark.range(n_legs).selectExpr(passenger_expr, "id", *route_exprs, day_expr)
    )


def test_fuzzy_match_avoids_shuffling_a_row_per_substring(spark, tmp_path):
    session = create_session(spark, NO_AUTOMATIC_BROADCAST)
    near_duplicates = create_df(
        session, "text string", [("abcdefghijklmno",), ("abcdefghjklmno",)]
    )
    with counting_rows(session, tmp_path) as metrics:
        matches = match_within_one_edit(
            near_duplicates.union(session.range(3000).selectExpr("md5(string(id))")),
            "text",
        )
        one_edit_matches = collect_sorted_rows(matches.filter("distance = 1"))
    assert one_edit_matches == [
        ("abcdefghijklmno", "abcdefghjklmno", 1),
        ("abcdefghjklmno", "abcdefghijklmno", 1),
    ]
    assert metrics["shuffled"] < 12 * 3000


def test_maximal_itemsets_shuffle_shared_flights_at_most_three_times(spark, tmp_path):
    legs, n_shared = make_group_legs(
        create_session(spark, NO_AUTOMATIC_BROADCAST), 3, 20, 100
    )
    with counting_rows(spark, tmp_path) as metrics:
        itemsets = collect_sorted_rows(
            find_maximal_itemsets(legs, "passenger_id", "flight_id", 3)
        )
    assert itemsets == [
        (list(range(offset, offset + 20)), 100) for offset in (0, 20, 40)
    ]
    assert metrics["shuffled"] < 4 * n_shared


def test_pagerank_shuffles_individual_edges_once(spark, tmp_path):
    node_pairs = (
        create_session(spark, NO_AUTOMATIC_BROADCAST)
        .range(300 * 300)
        .selectExpr("id DIV 300 AS a", "id % 300 AS b", "1 AS weight")
    )
    edges = symmetrize_edges(node_pairs.filter("a < b"))
    with counting_rows(spark, tmp_path) as metrics:
        ranks = collect_sorted_rows(
            compute_weighted_pagerank(edges, n_passes=6, damping=0.85)
        )
    assert ranks == [(node, 299, pytest.approx(1)) for node in range(300)]
    assert metrics["shuffled"] < 1.5 * 300 * 299


def test_count_shared_groups_avoids_shuffling_a_row_per_shared_group(spark, tmp_path):
    session = create_session(spark, NO_AUTOMATIC_BROADCAST)
    groups = {
        member: set(range(member, member + (400 if member < 2 else 50)))
        for member in range(100)
    }
    memberships = create_df(
        session,
        "member bigint, group bigint",
        [(member, group) for member in groups for group in groups[member]],
    )
    pairs = create_df(
        session, "member1 bigint, member2 bigint", make_group_pairs(1, 100)
    )
    with counting_rows(session, tmp_path) as metrics:
        pair_counts = collect_sorted_rows(count_shared_groups(pairs, memberships))
    assert pair_counts == [
        (a, b, len(groups[a]), len(groups[b]), len(groups[a] & groups[b]))
        for a, b in make_group_pairs(1, 100)
    ]
    assert metrics["shuffled"] < 15 * len(pair_counts)


def test_joint_leg_counts_and_run_lengths_share_one_shuffle(spark, tmp_path):
    legs, n_shared = make_group_legs(
        create_session(spark, NO_AUTOMATIC_BROADCAST), 3, 20, 40
    )
    with counting_rows(spark, tmp_path) as metrics:
        runs = collect_sorted_rows(find_longest_joint_runs(legs, 3, "uk"))
    assert runs == [(*pair, 40, 2) for pair in make_group_pairs(3, 20)]
    assert metrics["shuffled"] < 3 * n_shared


def test_frequent_triples_prune_flights_of_isolated_pairs(spark, tmp_path):
    pair_legs, n_shared = make_group_legs(
        create_session(spark, NO_AUTOMATIC_BROADCAST), 100, 2, 100
    )
    legs = pair_legs.union(
        create_legs_df(
            pair_legs.sparkSession,
            [(-1, flight, None, None, None) for flight in range(4)],
        )
    )
    with counting_rows(spark, tmp_path) as metrics:
        assert collect_sorted_rows(
            find_frequent_triples(legs, "passenger_id", "flight_id", 3)
        ) == [([-1, 0, 1], 4)]
    assert metrics["shuffled"] < 6.75 * n_shared


def test_hot_member_in_large_group_does_not_reshuffle_all_memberships(spark, tmp_path):
    def count_shuffled_rows(large_group_size):
        session = create_session(
            spark, NO_AUTOMATIC_BROADCAST | {LARGE_GROUP_SIZE.setting: large_group_size}
        )
        memberships = session.range(500 * 20).selectExpr(
            "id DIV 20 AS member", "if(id % 20 = 0, 0, id) AS group"
        )
        with counting_rows(session, tmp_path) as metrics:
            pairs = collect_sorted_rows(
                find_frequent_pairs(
                    memberships.union(memberships.selectExpr("-1L", "group")),
                    "member",
                    "group",
                    3,
                )
            )
        assert pairs == [(-1, member, 20) for member in range(500)]
        return metrics["shuffled"]

    assert count_shuffled_rows(large_group_size=100) < 1.1 * count_shuffled_rows(
        large_group_size=10_000
    )


PERIOD_BOUNDARIES = date(2017, 1, 1), date(2017, 7, 1), date(2017, 12, 31)


def test_churn_aggregates_shared_flights_before_shuffle(spark, tmp_path):
    legs, n_shared = make_group_legs(
        create_session(spark, NO_AUTOMATIC_BROADCAST), 3, 20, 40
    )
    with counting_rows(spark, tmp_path) as metrics:
        changes = collect_sorted_rows(
            compute_companion_churn(legs, 3, *PERIOD_BOUNDARIES)
        )
    assert changes == [(*pair, 40, 0, "lost") for pair in make_group_pairs(3, 20)]
    assert metrics["shuffled"] < n_shared


@pytest.mark.parametrize("flights", [(-3, -1, 0), (-(2**63), 0, 2**63 - 1)])
def test_churn_distinguishes_periods_for_any_flight_id(spark, flights):
    first_period = [
        (passenger_id, flight, None, None, "2017-01-05")
        for passenger_id in (1, 2)
        for flight in flights
    ]
    second_period = [(3, flight, None, None, "2017-08-05") for flight in flights]
    second_period += [
        (passenger_id, flights[0], None, None, "2017-08-05") for passenger_id in (1, 2)
    ]
    assert collect_sorted_rows(
        compute_companion_churn(
            create_legs_df(spark, first_period + second_period), 2, *PERIOD_BOUNDARIES
        )
    ) == [(1, 2, 3, 1, "lost")]


def test_contact_count_shuffle_bytes_do_not_grow_with_flight_size(spark, tmp_path):
    session = create_session(spark, NO_AUTOMATIC_BROADCAST)
    n_passengers = 8000
    shuffle_bytes = []
    for flight_size in 20, 400:
        position_expr = (
            "row_number() OVER (PARTITION BY id % 5 ORDER BY xxhash64(id)) - 1"
        )
        id_exprs = ["id DIV 5", f"({position_expr}) DIV {flight_size} * 5 + id % 5"]
        legs = create_legs_df(session, []).union(
            session.range(5 * n_passengers).selectExpr(
                *id_exprs, "'fr'", "'de'", "'2017-01-05'"
            )
        )
        with counting_rows(session, tmp_path) as metrics:
            contact_counts = collect_sorted_rows(estimate_contact_counts(legs))
        assert len(contact_counts) == n_passengers and all(
            n_flights == 5 and 4 * flight_size < n <= 5 * flight_size
            for _, n_flights, n in contact_counts
        )
        shuffle_bytes.append(metrics["shuffled bytes"])
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
