"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from legwork.sources.tables import TABLE_COLUMNS, to_schema_ddl
from legwork.sql import prepend_ctes

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it does not start a Python worker."""
    return spark.createDataFrame(
        _create_arrow_table(dict(column.split() for column in schema.split(", ")), rows)
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return create_df(spark, to_schema_ddl(TABLE_COLUMNS[table_name]), rows)


def create_legs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_table_df(spark, "flight_legs", rows)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables not in ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            _create_arrow_table(columns, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, query: str, **dataframes: DataFrame) -> list[tuple]:
    """Run a DuckDB query that can reference the input tables, the shared CTEs and the named Spark ``dataframes``."""
    with connect_duckdb(data_dir) as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(prepend_ctes(query)).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result, comparing doubles with a tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(data_type)])
            for name, data_type in zip(relation.columns, relation.types)
        ]
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def create_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Create a separate SparkSession with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def counting_rows(spark: SparkSession, log_folder: Path) -> Iterator[Counter]:
    """Count the rows that the block has ``read`` from files and ``shuffled``, and its ``shuffled bytes``."""
    sc = spark.sparkContext
    jvm = spark._jvm
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    scala_sc = sc._jsc.sc()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = [
        job_group_id,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_folder.as_uri()),
    ]
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        scala_sc.listenerBus().waitUntilEmpty(300_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()

    stage_ids = set()
    with open(log_folder / job_group_id, encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if (
                event["Event"] == "SparkListenerJobStart"
                and event["Properties"].get("spark.jobGroup.id") == job_group_id
            ):
                stage_ids.update(event["Stage IDs"])
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stage_ids
            ):
                metrics["read"] += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                metrics["shuffled"] += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["shuffled bytes"] += event["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Bytes Written"]


def read_report_lines(report_dir: str) -> list[str]:
    """Read a CSV report as one header line followed by the data lines of its part files, in file name order."""
    part_files = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(Path(report_dir).glob("*.csv"))
    ]
    return part_files[0][:1] + [line for lines in part_files for line in lines[1:]]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _create_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
