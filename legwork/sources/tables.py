"""Input table schemas and a reader that validates column names and types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.folders import HadoopDirectory
from legwork.sources.versions import VersionedFolder

LEG_COLUMNS = {
    "passenger_id": "bigint",
    "flight_id": "bigint",
    "from_country": "string",
    "to_country": "string",
    "flight_date": "string",
}
PASSENGER_COLUMNS = {
    "passenger_id": "bigint",
    "first_name": "string",
    "last_name": "string",
}
LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# Required columns for each table. Extra columns are allowed and column order doesn't matter.
TABLE_COLUMNS = {
    "flight_legs": LEG_COLUMNS,
    "passengers": PASSENGER_COLUMNS,
    "leg_file_lines": LINE_COLUMNS,
    "passenger_file_lines": LINE_COLUMNS,
    "leg_updates": {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "change_kind": "string",
        **LEG_COLUMNS,
    },
    "passenger_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **PASSENGER_COLUMNS,
    },
    "watched_passengers": {"passenger_id": "bigint", "watch_date": "date"},
    "countries": {
        "country_code": "string",
        "country_name": "string",
        "area_name": "string",
    },
    "pair_requests": {
        "request_id": "bigint",
        "more_than": "int",
        "date_from": "date",
        "date_to": "date",
    },
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint"},
    "orders": {"o_orderkey": "bigint", "o_orderdate": "timestamp_ntz"},
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
    },
}
# The output subdirectories that a CSV load writes these tables to, and their partition column.
LOADED_TABLES = {"flight_legs": "legs", "passengers": "passengers"}
ACCEPTED = "accepted"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, required_columns: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select ``required_columns`` from ``df``, or raise a ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, data_type in required_columns.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*required_columns)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and validate ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    If it doesn't exist, fall back to CSV load output in ``data_dir``. ``flight_date`` may be a date or a string.
    """
    file_name = f"{table_name}.parquet"
    load_versions = []
    if table_name in LOADED_TABLES and not HadoopDirectory(spark, data_dir).names(
        file_name
    ):
        load_versions = VersionedFolder(
            spark, f"{data_dir}/{LOADED_TABLES[table_name]}"
        ).versions()
    if load_versions:
        schema = to_schema_ddl(
            {**TABLE_COLUMNS[table_name], "flight_date": "date", ACCEPTED: "string"}
        )
        df = (
            spark.read.schema(schema)
            .parquet(load_versions[-1].path)
            .filter(F.col(ACCEPTED) == "true")
        )
    else:
        df = spark.read.parquet(f"{data_dir}/{file_name}")
    if ("flight_date", "date") in df.dtypes:
        df = df.withColumn("flight_date", F.col("flight_date").cast("string"))
    return require_columns(df, TABLE_COLUMNS[table_name], table_name)


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
