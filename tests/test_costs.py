"""Test that jobs return correct rows without excessive shuffling and that partition counts scale with input size."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from legwork.models.destinations import recommendations
from legwork.models.logistic import CUTOFF, fit_logistic_regression
from legwork.operators.cooccurrence import find_frequent_pairs, find_shared_groups
from legwork.operators.counting import count_distinct_by_cell
from legwork.operators.graphs import symmetrize_edges, core_numbers
from legwork.operators.histories import History
from legwork.operators.partners import find_top_partners
from legwork.operators.similarity import find_similar_sets
from legwork.plans.contacts import trace_contact_chains
from legwork.plans.traffic import find_earliest_arrivals
from legwork.scratch import materialize
from legwork.session import BROADCAST_ROWS, LARGE_GROUP_SIZE, TASK_ROWS
from tests.support import (
    counting_rows,
    create_df,
    create_legs_df,
    collect_sorted_rows,
    create_session,
)

pytestmark = pytest.mark.side_by_side

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_similar_sets_do_not_recount_all_pairs_for_one_large_group(spark, tmp_path):
    session = create_session(
        spark, NO_AUTOMATIC_BROADCAST | {LARGE_GROUP_SIZE.setting: 100}
    )
    rows = [
        (member, group)
        for member in range(100)
        for group in [-1, -2, *range(member * 40, member * 40 + 40)]
    ]
    rows += [(member, -3) for member in range(100, 300)] + [
        (member, -9 - n) for member in (100, 101) for n in range(3)
    ]
    with counting_rows(session, tmp_path) as metrics:
        similar_pairs = collect_sorted_rows(
            find_similar_sets(
                create_df(session, "member bigint, group bigint", rows),
                "member",
                "group",
                0.6,
                4,
            )
        )
    assert similar_pairs == [(100, 101, 4, 1.0)]
    assert metrics["shuffled"] < 6 * len(rows)


@pytest.mark.parametrize(
    "kind, ids",
    [("bigint", [-(2**63), -1, 0, 127, 255, 2**63 - 1]), ("string", ["", "a", "é"])],
)
def test_shared_groups_preserve_edge_case_ids(spark, kind, ids):
    df = create_df(
        spark,
        f"member int, group {kind}",
        [(member, group) for member in (1, 2) for group in ids],
    )
    assert collect_sorted_rows(find_shared_groups(df, "member", "group", 1)) == [
        (1, 1, 2, group) for group in ids
    ]


def test_frequent_pairs_avoid_pair_explosion_for_members_of_many_groups(
    spark, tmp_path
):
    df = spark.range(200 * 100).selectExpr(
        "id DIV 100 AS member", "if(id % 100 = 0, 0, id % 19899) AS group"
    )
    with counting_rows(spark, tmp_path) as metrics:
        assert collect_sorted_rows(find_frequent_pairs(df, "member", "group", 1)) == [
            (0, 199, 99)
        ]
    assert metrics["shuffled"] < 3.5 * 200 * 100


def test_logistic_regression_on_materialized_rows_matches_aggregated_fit_with_minimal_shuffle(
    spark, tmp_path
):
    training_df = materialize(
        spark.range(3000).selectExpr(
            "id % 2000 / 2000 AS x", "id % 2000 + id % 7 * 200 > 1500 AS y"
        )
    )
    with counting_rows(spark, tmp_path) as metrics:
        direct_prediction = fit_logistic_regression(
            training_df, [F.col("x")], F.col("y"), merge_equal=False
        )
    aggregated_prediction = fit_logistic_regression(
        training_df, [F.col("x")], F.col("y")
    )
    assert (
        training_df.agg(
            F.max(F.abs(direct_prediction - aggregated_prediction))
        ).first()[0]
        < 1e-8
    )
    assert metrics["shuffled"] < 100


def test_matrix_recommendations_match_join_recommendations(spark, tmp_path):
    def collect_recommendations(session):
        route_exprs = [f"string(pmod(xxhash64(id, {salt}), 12))" for salt in (1, 2)]
        legs_df = create_legs_df(session, []).union(
            session.range(1200).selectExpr(
                "id % 400", "id", *route_exprs, "'2017-01-05'"
            )
        )
        return collect_sorted_rows(
            recommendations(
                legs_df,
                session.range(14).selectExpr("string(id) country_code"),
                CUTOFF,
                9,
            )
        )

    with counting_rows(spark, tmp_path) as metrics:
        matrix_rows = collect_recommendations(spark)
    join_rows = collect_recommendations(
        create_session(spark, {BROADCAST_ROWS.setting: 0})
    )
    assert matrix_rows == [
        (*row[:3], pytest.approx(row[3], abs=2e-12)) for row in join_rows
    ]
    assert metrics["shuffled"] < 4 * 1200


def test_top_partners_prune_one_off_pairs_for_members_with_enough_repeat_partners(
    spark, tmp_path
):
    memberships_df = spark.range(30 * 60).selectExpr(
        "id % 60 AS seat", "id DIV 60 AS group"
    )
    memberships_df = memberships_df.selectExpr(
        "if(seat < 2, seat - 2 - 2 * group, seat - 2) AS member", "group"
    )
    with counting_rows(spark, tmp_path) as metrics:
        top_partners = collect_sorted_rows(
            find_top_partners(materialize(memberships_df), top=1)
        )
    assert [row for row in top_partners if row[0] in (-2, 0, 7)] == [
        (-2, 1, -1, 1),
        (0, 1, 1, 30),
        (7, 1, 0, 30),
    ]
    assert metrics["shuffled"] < 5 * 30 * 60


def test_earliest_arrivals_do_not_shuffle_every_daily_flight(spark, tmp_path):
    start_date = date(2017, 1, 29)
    daily_leg_exprs = [
        "id",
        "id",
        "string(id % 5)",
        "string(id % 5 + 1)",
        f"string(date_add('{start_date}', int(id DIV 5)))",
    ]
    legs_df = create_legs_df(spark, []).union(
        spark.range(5 * 700).selectExpr(*daily_leg_exprs)
    )
    with counting_rows(spark, tmp_path) as metrics:
        arrivals = collect_sorted_rows(
            find_earliest_arrivals(
                legs_df,
                spark.range(6).selectExpr("string(id) country_code"),
                start_date,
            )
        )
    assert arrivals == [
        (str(a), str(b), start_date + timedelta(b - a - 1), b - a)
        for a in range(6)
        for b in range(a + 1, 6)
    ]
    assert metrics["shuffled"] < 700


def test_long_watch_periods_are_not_exploded_into_daily_rows(spark, tmp_path):
    legs_df = create_legs_df(spark, []).union(
        spark.range(100).selectExpr("id", "1L", "'fr'", "'de'", "'2017-01-05'")
    )
    watchlist_df = create_df(
        spark, "passenger_id bigint, watch_date date", [(0, date(2017, 1, 1))]
    )
    with counting_rows(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            trace_contact_chains(legs_df, watchlist_df, watch_days=300, max_steps=2)
        )
    assert actual == [
        (0, date(2017, 1, 1), 0),
        *[(passenger_id, date(2017, 1, 5), 1) for passenger_id in range(1, 100)],
    ]
    assert metrics["shuffled"] + metrics["read"] < 3000


def test_core_numbers_do_not_reshuffle_all_edges_when_few_nodes_change(spark, tmp_path):
    session = create_session(spark, NO_AUTOMATIC_BROADCAST)
    edges = [(a, b, 1) for a in range(100) for b in range(a)] + [
        (node, node + 1, 1) for node in range(99, 105)
    ]
    edges_df = symmetrize_edges(
        create_df(session, "a bigint, b bigint, weight bigint", edges)
    )
    with counting_rows(session, tmp_path) as metrics:
        cores = collect_sorted_rows(core_numbers(edges_df).select("node", "core"))
    assert cores == [(node, 99 if node < 100 else 1) for node in range(106)]
    assert metrics["shuffled"] < 3 * edges_df.count()


def test_history_partitions_scale_with_row_count(spark):
    df = (
        create_session(spark, {TASK_ROWS.setting: 2000})
        .range(40_000)
        .selectExpr("id DIV 4 AS key", "id AS step")
    )
    numbered_df = (
        History(df, ["key"], ["step"])
        .running_count("n")
        .rows.withColumn("task", F.spark_partition_id())
    )
    partition_stats = (
        numbered_df.groupBy("task").agg(F.count("*"), F.sum("n")).collect()
    )
    assert sum(total for _, _, total in partition_stats) == 100_000
    assert max(size for _, size, _ in partition_stats) < 4000


def test_distinct_count_partitions_scale_with_id_count(spark):
    df = (
        create_session(spark, {TASK_ROWS.setting: 2000})
        .range(40_000)
        .withColumn("day", F.col("id") % 7)
    )
    partition_counts_df = count_distinct_by_cell(
        df,
        ["day"],
        lambda days_df: days_df.withColumn("task", F.spark_partition_id()),
        ["task"],
        {"n_ids": "id"},
    )
    partition_sizes = [
        n_ids for _, _, n_ids in collect_sorted_rows(partition_counts_df)
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 4000
