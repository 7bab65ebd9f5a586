"""Check that History window functions return the same rows whether or not keys are split into segments."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from legwork.operators.histories import History
from legwork.operators.runs import summarize_runs
from legwork.session import HOT_KEY_ROWS
from tests.support import create_df, sort_rows, collect_sorted_rows, create_session

pytestmark = pytest.mark.side_by_side

SCHEMA = "key int, step int, value string"
parametrize_hot_key_threshold = pytest.mark.parametrize(
    "hot_key_rows", [1, 10**9], ids=["cut", "whole"]
)


def generate_skewed_rows():
    """Generate rows with two hot keys among many, including duplicates, ties, nulls and a long run of null values."""
    rng = random.Random(0)
    keys = [0] * 30 + [1] * 15 + list(range(2, 30))
    steps = [None, *range(600)]
    rows = [
        (rng.choice(keys), rng.choice(steps), rng.choice([None, *"abcdefghij!"]))
        for _ in range(1500)
    ]
    return (
        rows
        + rows[:200]
        + [(0, step, None) for step in range(600, 900)]
        + [(98, 1, "!"), (99, 1, None)]
    )


def group_by_key(rows):
    return {
        key: list(history)
        for key, history in groupby(sort_rows(set(rows)), key=lambda row: row[0])
    }


@parametrize_hot_key_threshold
def test_window_columns(spark, hot_key_rows):
    expected = []
    for history in group_by_key(generate_skewed_rows()).values():
        values = [value for _, _, value in history]
        padded = [None, None, *values]
        for index, row in enumerate(history):
            n_changes = sum(
                previous != value
                for previous, value in zip(padded[1:], values[: index + 1])
            )
            first, last = (
                next(filter(None, candidates), None)
                for candidates in (values, reversed(values[:index]))
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    padded[index + 1],
                    padded[index],
                    n_changes,
                    first,
                    last,
                )
            )

    df = create_df(
        create_session(spark, {HOT_KEY_ROWS.setting: hot_key_rows}),
        SCHEMA,
        generate_skewed_rows(),
    )
    value = F.col("value")
    history = (
        History(df, ["key"], ["step", "value"])
        .running_count("number")
        .lags(["one_back", "two_back"], value)
        .running_count("n_changes", ~value.eqNullSafe(F.col("one_back")))
        .first_known("first", value)
        .last_before("last", value)
    )
    assert collect_sorted_rows(history.rows) == expected


@parametrize_hot_key_threshold
def test_summarize_runs(spark, hot_key_rows):
    expected = []
    for key, history in group_by_key(generate_skewed_rows()).items():
        runs = groupby(
            (value for _, _, value in history), key=lambda value: value == "!"
        )
        distinct_counts = [
            len(set(values) - {None}) for is_reset, values in runs if not is_reset
        ]
        expected.append(
            (
                key,
                max(distinct_counts, default=0),
                0 if history[-1][2] == "!" else distinct_counts[-1],
                len(distinct_counts),
            )
        )

    df = create_df(
        create_session(spark, {HOT_KEY_ROWS.setting: hot_key_rows}),
        SCHEMA,
        generate_skewed_rows(),
    )
    history = History(df, ["key"], ["step", "value"])
    assert (
        collect_sorted_rows(summarize_runs(history, ["value"], F.col("value") == "!"))
        == expected
    )


def test_hot_key_is_distributed_across_partitions(spark):
    settings = {
        HOT_KEY_ROWS.setting: 1000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    df = (
        create_session(spark, settings)
        .range(60_000)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS step")
    )
    numbered_df = (
        History(df, ["key"], ["step"])
        .running_count("number")
        .rows.withColumn("task", F.spark_partition_id())
    )
    partition_stats = (
        numbered_df.filter("key = 0")
        .groupBy("task")
        .agg(F.count("*"), F.bool_and(F.expr("number = step / 3 + 1")))
    )
    _, partition_sizes, is_correct = zip(*partition_stats.collect())
    assert all(is_correct)
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000
