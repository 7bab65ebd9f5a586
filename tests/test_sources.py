"""Tests for file, report and table I/O: data integrity and atomic writes."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from legwork.plans.loading import load_legs
from legwork.sources.line_files import read_lines, write_lines
from legwork.sources.stored import KeyedTable, PartitionedTable, StoredTable
from legwork.sources.tables import PASSENGER_COLUMNS, require_columns
from tests.support import (
    create_df,
    collect_sorted_rows,
    create_session,
    create_table_df,
)

pytestmark = pytest.mark.side_by_side

SCHEMA = "key int, value string"


def test_require_columns_accepts_extra_and_reordered_columns(spark):
    df = create_df(
        spark,
        "last_name string, age int, passenger_id bigint, first_name string",
        [("B", 9, 1, "A")],
    )
    assert collect_sorted_rows(
        require_columns(df, PASSENGER_COLUMNS, "passengers")
    ) == [(1, "A", "B")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    session = create_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 1,
        },
    )
    assert collect_sorted_rows(
        read_lines(session, str(tmp_path)).drop("file_name")
    ) == list(enumerate(lines, start=1))


def test_write_lines_splits_long_file_and_repeats_header_in_each_part(spark, tmp_path):
    lines_df = create_table_df(
        spark,
        "leg_file_lines",
        [("a/b.csv", line_no, f"line {line_no}") for line_no in range(1, 6)],
    )
    write_lines(lines_df, str(tmp_path / "out"), lines_per_part=3)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("*.txt"))]
    assert parts == [["line 1", "line 2"], ["line 1", "line 3", "line 4", "line 5"]]


def test_load_legs_maps_columns_by_header_and_quarantines_invalid_input(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "a.csv").write_text(
        'passengerId,flightId,from,to,date\n1,2,uk,,2017-1-5\nx,2,uk,fr,2017-1-5\n1,"2\n'
    )
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(b'date,to,from,flightId,passengerId\n2017-01-06,"f,r",de,4,3\n')
    )
    (input_dir / "c.csv").write_text("passengerId,from,to\n5,uk,fr\n")

    legs_df = load_legs(spark, str(input_dir), str(tmp_path / "out"))
    valid_df = legs_df.drop("file_name", "line_no").withColumn(
        "flight_date", F.col("flight_date").cast("string")
    )
    assert collect_sorted_rows(valid_df) == [
        (1, 2, "uk", None, "2017-01-05"),
        (3, 4, "de", "f,r", "2017-01-06"),
    ]
    rejected_lines_df = spark.read.parquet(
        str(tmp_path / "out/quarantine/legs_lines/v*")
    ).drop("file_name")
    assert collect_sorted_rows(rejected_lines_df) == [
        (2, "missing_column", "5,uk,fr"),
        (3, "bad_passenger_id", "x,2,uk,fr,2017-1-5"),
        (4, "broken_quoting", '1,"2'),
    ]
    rejected_files_df = spark.read.parquet(
        str(tmp_path / "out/quarantine/legs_files/v*")
    ).select("missing_columns")
    assert collect_sorted_rows(rejected_files_df) == [(["flightId", "date"],)]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, "old")]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(id) key", "if(id < 3, 'new', raise_error('stop')) value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_merges_upsert_and_delete_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.replace(
        create_df(
            spark, SCHEMA, [(None, "no key"), (1, "a"), (1, "a"), (2, "b"), (3, "c")]
        )
    )
    for changes, expected in [
        ([(1, "new", False), (2, None, True)], [(1, "new"), (3, "c")]),
        ([(2, "back", False), (9, None, True)], [(1, "new"), (2, "back"), (3, "c")]),
        ([(1, None, True), (4, None, False)], [(2, "back"), (3, "c"), (4, None)]),
    ]:
        table.merge(create_df(spark, f"{SCHEMA}, is_deleted boolean", changes))
        assert collect_sorted_rows(table.read()) == [(None, "no key"), *expected]
    assert len(table.superseded_folders()) == 3


def test_replace_partitions_overwrites_only_partitions_in_input(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value string, key int", ["key"])
    table.replace_partitions(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "c")]))
    table.replace_partitions(create_df(spark, SCHEMA, [(2, "d"), (3, "e")]))
    assert collect_sorted_rows(table.read().select("key", "value")) == [
        (1, "a"),
        (2, "d"),
        (3, "e"),
    ]
