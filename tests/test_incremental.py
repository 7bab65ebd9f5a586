"""Check that a small incremental batch gives correct results while reading and shuffling little of a large history."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from legwork.plans.refresh import IncrementalPairReport
from legwork.plans.updates import get_or_create_legs_table
from legwork.streaming import feed
from tests.support import (
    counting_rows,
    create_legs_df,
    collect_sorted_rows,
    create_table_df,
)

pytestmark = pytest.mark.side_by_side

N_LEGS, ACCOUNT = 300_000, -1


def make_long_history(spark):
    """Build legs where groups of four share three flights and one account is on every flight. Dates increase with flight ID."""
    seats = spark.range(N_LEGS).selectExpr("id % 5 AS seat", "id DIV 5 AS flight")
    passenger_expr = f"if(seat = 4, {ACCOUNT}, flight DIV 3 * 4 + seat)"
    day_expr = "string(date_add(DATE '2017-01-01', int(flight DIV 600)))"
    return create_legs_df(spark, []).union(
        seats.selectExpr(passenger_expr, "flight", "'fr'", "'de'", day_expr)
    )


def make_small_batch(spark):
    return create_legs_df(
        spark,
        [
            (passenger_id, -7, "it", "es", "2017-01-10")
            for passenger_id in (ACCOUNT, 0, 1, 8)
        ],
    )


def to_upserts(legs):
    return legs.selectExpr(
        "1L AS update_id",
        "TIMESTAMP_NTZ '2018-07-01' AS received_at",
        "'put' AS change_kind",
        "*",
    )


def follow(job, history, batch):
    """Store the history and then the batch, assert the batch costs far less than a full scan, and return the result."""
    job.store(job.prepare(history), 0)
    with counting_rows(job.spark, Path(job.folder)) as metrics:
        job.store(job.prepare(batch), 1)
    assert 0 < metrics["read"] < N_LEGS / 8
    assert metrics["shuffled"] < N_LEGS / 100
    return job.result()


def test_watch_alerts_process_late_legs_incrementally(spark, tmp_path):
    job = feed.WatchAlerts(
        spark,
        create_table_df(spark, "watched_passengers", [(-5, date(2017, 1, 1))]),
        str(tmp_path),
    )
    late_legs = create_legs_df(spark, [(-5, 4, "fr", "de", "2017-01-01")])
    alerts = follow(job, to_upserts(make_long_history(spark)), to_upserts(late_legs))
    assert collect_sorted_rows(alerts) == [
        (4, -5, contact) for contact in (ACCOUNT, 4, 5, 6, 7)
    ]


def test_refresh_computes_pairs_only_for_changed_seats(spark, tmp_path):
    legs = get_or_create_legs_table(make_long_history(spark), str(tmp_path))
    report = IncrementalPairReport(spark, str(tmp_path))
    report.start(legs)
    cancellation = create_table_df(
        spark,
        "leg_updates",
        [(2, datetime(2018, 7, 1), "cancel", 1, 2, None, None, None)],
    )
    with counting_rows(spark, tmp_path) as metrics:
        changes = report.refresh(
            legs, cancellation.union(to_upserts(make_small_batch(spark)))
        )
    assert 0 < metrics["read"] < N_LEGS / 8
    assert metrics["shuffled"] < N_LEGS / 100
    assert collect_sorted_rows(changes) == [(ACCOUNT, 0, 3, 4), (ACCOUNT, 8, 3, 4)]
