"""Tests for job execution: the CLI, shared storage and Spark query plans."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from legwork import cli
from legwork.jobs import discover_jobs
from legwork.operators.joins import skew_join
from legwork.plans import itineraries, reports
from legwork.plans.legs import filter_dated_legs, read_legs
from legwork.scratch import SHARED_FOLDER_SETTING, get_shared_root, short_lived_shuffles
from tests.support import (
    collect_sorted_rows,
    create_session,
    read_report_lines,
    write_tables,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_reports_command_reads_csv_inputs_and_prints_preview_on_rerun(
    spark, tmp_path, capsys
):
    leg_lines = [
        f"{passenger_id},{flight_id},fr,de,2017-01-0{flight_id}"
        for passenger_id in (1, 2)
        for flight_id in (1, 2)
    ]
    (tmp_path / "legs.csv").write_text(
        "\n".join(["passengerId,flightId,from,to,date", *leg_lines])
    )
    (tmp_path / "people.csv").write_text("passengerId,firstName,lastName\n1,A,B\n")
    command = [
        "reports",
        str(tmp_path),
        str(tmp_path / "out"),
        "--range-more-than",
        "1",
        "--until",
        "2017-01-09",
    ]
    cli.main([*command, "--leg-files", "legs.csv", "--passenger-files", "people.csv"])
    [report_dir] = tmp_path.glob(
        "out/range_pairs+more_than-1+since-2017-01-01+until-2017-01-09/v*"
    )
    assert read_report_lines(report_dir)[1:] == ["1;2;2;2017-01-01;2017-01-02"]
    assert capsys.readouterr().out == ""

    cli.main(command)
    assert "2017-01-02" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", flight_legs=[(1, 1, "uk", "fr", "2017-1-5")]
    )
    cli.main(
        [
            "flights_by_date_bucket",
            data_dir,
            "--grain",
            "quarter",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("quarter", "2017-Q1", 1, 1, 1)
    ]


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in discover_jobs()
        if f"`{name}`" not in readme or name not in help_text
    ] == []


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    contexts = [short_lived_shuffles(session), short_lived_shuffles(session)]
    values_after_exit = []
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        values_after_exit.append(session.conf.get(config_key))
    assert values_after_exit == ["true", "false"]


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(cluster_session)


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    skewed_df = (
        create_session(spark, settings)
        .range(30_000, numPartitions=4)
        .selectExpr("if(id % 2 = 0, 0, id) key", "id")
    )
    result_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max(F.col("id") + F.col("count")))
    )
    assert len(result_df.collect()) == 15_001
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, small_tables, capsys):
    filtered_df = filter_dated_legs(
        read_legs(spark, small_tables),
        ["flight_id"],
        since=date(2017, 1, 1),
        until=date(2017, 2, 1),
    )
    plan = get_query_plan(reports.count_by_date(filtered_df), capsys)
    assert "ReadSchema: struct<flight_id:bigint,flight_date:string>" in plan
    assert "GreaterThan(flight_date,2017)" in plan


@pytest.mark.parametrize(
    "transformation",
    [
        reports.runs_away_from_home,
        itineraries.runs_away_from_own_home,
        lambda legs_df: itineraries.journeys(legs_df, 14),
    ],
    ids=["runs", "own home", "journeys"],
)
def test_travel_history_transformations_shuffle_once_without_skew(
    spark, small_tables, capsys, transformation
):
    assert (
        get_query_plan(transformation(read_legs(spark, small_tables)), capsys).count(
            ") Exchange"
        )
        == 1
    )
