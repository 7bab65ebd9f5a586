"""Load leg and passenger CSV files by header name, quarantining invalid files and lines."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import parse_day
from legwork.functions.fields import parse_id, parse_text, split_fields, unquote
from legwork.operators.joins import skew_join
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.line_files import extract_header_lines, read_lines
from legwork.sources.stored import StoredTable, store_table
from legwork.sources.tables import ACCEPTED, read_table

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTED_FILES = 20


class NoUsableFileError(ValueError):
    """Raised when no input file of a given kind has all the required columns."""


@dataclass(frozen=True)
class FileColumn:
    """A required column. If ``reject_reason`` is set, a line is rejected when ``parse`` returns null."""

    heading: str
    name: str
    parse: Callable[[Column], Column]
    reject_reason: str | None = None


@dataclass(frozen=True)
class FileFormat:
    """A kind of input file and its required columns, in validation order."""

    kind: str
    columns: Sequence[FileColumn]

    @property
    def headings(self) -> list[str]:
        """The required header names, which must match exactly."""
        return [column.heading for column in self.columns]


# The two input formats, with the header names used by the upstream sources.
LEG_FILE = FileFormat(
    "legs",
    [
        FileColumn("passengerId", "passenger_id", parse_id, "bad_passenger_id"),
        FileColumn("flightId", "flight_id", parse_id, "bad_flight_id"),
        FileColumn("from", "from_country", parse_text),
        FileColumn("to", "to_country", parse_text),
        FileColumn("date", "flight_date", parse_day, "bad_date"),
    ],
)
PASSENGER_FILE = FileFormat(
    "passengers",
    [
        FileColumn("passengerId", "passenger_id", parse_id, "bad_passenger_id"),
        FileColumn("firstName", "first_name", parse_text),
        FileColumn("lastName", "last_name", parse_text),
    ],
)


def read_headers(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the output of ``extract_header_lines`` with ``headings`` and ``missing_columns`` added.

    ``headings`` is empty if the header has malformed quoting. The result is materialized so that,
    as long as it is small, it can be joined to the lines without shuffling them.
    """
    headings = F.coalesce(
        F.transform(split_fields(F.col("header_text")), unquote), F.array()
    )
    missing_columns = F.array_except(F.lit(file_format.headings), "headings")
    return materialize(
        extract_header_lines(lines)
        .withColumn("headings", headings)
        .withColumn("missing_columns", missing_columns)
    )


def summarize_headers(headers: DataFrame, file_format: FileFormat) -> DataFrame:
    """Report each file's missing columns, extra columns, acceptance status and data line count."""
    return headers.select(
        F.lit(file_format.kind).alias("file_kind"),
        "file_name",
        "missing_columns",
        F.filter(
            "headings", lambda heading: ~heading.isin("", *file_format.headings)
        ).alias("extra_columns"),
        (F.size("missing_columns") == 0).alias("accepted"),
        "n_lines",
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Parse each data line into typed columns and a ``reason``: the first failed check, or null if valid.

    Column order may differ between files. ``line_text`` is kept for rejected lines only. Materialize
    the result before filtering it, or Spark parses each line again for the filter.
    """
    positions = [
        F.array_position("headings", heading).cast("int") - 1
        for heading in file_format.headings
    ]
    layouts = headers.select(
        "file_name",
        "header_no",
        (F.size("missing_columns") > 0).alias("is_refused"),
        F.size("headings").alias("n_fields"),
        F.array(*positions).alias("positions"),
    )
    data_lines = skew_join(lines, layouts, "file_name").filter(
        F.col("line_no") != F.col("header_no")
    )
    raw_columns = {
        column.name: unquote(F.get("fields", F.col("positions")[index]))
        for index, column in enumerate(file_format.columns)
    }
    typed = (
        data_lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_columns)
        .withColumns(
            {
                column.name: column.parse(F.col(column.name))
                for column in file_format.columns
            }
        )
    )
    reason = (
        F.when(F.col("is_refused"), "missing_column")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.col("n_fields"), "field_count")
    )
    for column in file_format.columns:
        if column.reject_reason:
            reason = reason.when(F.col(column.name).isNull(), column.reject_reason)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    validated = typed.withColumn("reason", reason)
    return validated.select(
        "file_name", "line_no", *raw_columns, "reason", rejected_text
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``parse_lines``."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines``, with their file name, line number, reason and raw text."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def load_lines(
    lines: DataFrame,
    file_format: FileFormat,
    output_dir: str,
    needs_a_file: bool = False,
) -> DataFrame:
    """Write three tables under ``output_dir`` and return the accepted rows, read back from ``<kind>``.

    ``<kind>`` holds the typed rows, written once and partitioned by acceptance status.
    ``quarantine/<kind>_lines`` lists the rejected lines with their reasons, and ``quarantine/<kind>_files``
    lists the rejected files with their missing columns. If ``needs_a_file`` is set and no file is accepted,
    only the last table is written and ``NoUsableFileError`` is raised.
    """
    spark = lines.sparkSession
    quarantine_prefix = f"{output_dir}/quarantine/{file_format.kind}"
    headers = read_headers(lines, file_format)
    header_summary = summarize_headers(headers, file_format)
    rejected_files = store_table(
        header_summary.filter("NOT accepted"), f"{quarantine_prefix}_files"
    ).take(MAX_LOGGED_REJECTED_FILES)
    errors = [
        f"{file.file_name} lacks {', '.join(file.missing_columns)}"
        for file in rejected_files
    ]
    if needs_a_file and header_summary.filter("accepted").isEmpty():
        raise NoUsableFileError(
            f"no file of {file_format.kind} is usable: {'; '.join(errors) or 'none has a header'}"
        )
    for error in errors:
        log.warning("a file is refused: %s", error)

    parsed = parse_lines(lines, headers, file_format).withColumn(
        ACCEPTED, F.isnull("reason").cast("string")
    )
    table = StoredTable(spark, f"{output_dir}/{file_format.kind}", parsed.schema)
    table.folder.commit(parsed.write.partitionBy(ACCEPTED).parquet)
    store_table(
        get_rejected_lines(table.read().filter(F.col(ACCEPTED) == "false")),
        f"{quarantine_prefix}_lines",
    )
    return (
        table.read()
        .filter(F.col(ACCEPTED) == "true")
        .drop("reason", "line_text", ACCEPTED)
    )


def load_legs(
    spark: SparkSession, path: str, output_dir: str, needs_a_file: bool = True
) -> DataFrame:
    """Load the leg file at ``path``, or all files under it. See ``load_lines``."""
    return load_lines(read_lines(spark, path), LEG_FILE, output_dir, needs_a_file)


def load_passengers(
    spark: SparkSession, path: str, output_dir: str, needs_a_file: bool = True
) -> DataFrame:
    """Load the passenger file at ``path``, or all files under it. See ``load_lines``."""
    return load_lines(read_lines(spark, path), PASSENGER_FILE, output_dir, needs_a_file)


def _store_rejects(
    lines: DataFrame, file_format: FileFormat, output_dir: str | None
) -> DataFrame:
    base_dir = output_dir or new_scratch_path(lines.sparkSession, "rejects")
    parsed = materialize(
        parse_lines(lines, read_headers(lines, file_format), file_format)
    )
    return store_table(
        get_rejected_lines(parsed), f"{base_dir}/quarantine/{file_format.kind}_lines"
    )


def load_leg_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load leg file lines into a typed table, and quarantine rejected files and lines."""
    lines = read_table(spark, data_dir, "leg_file_lines")
    return load_lines(lines, LEG_FILE, output_dir or new_scratch_path(spark, "load"))


def load_passenger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load passenger file lines into a typed table, preserving names, and quarantine rejected files and lines."""
    lines = read_table(spark, data_dir, "passenger_file_lines")
    return load_lines(
        lines, PASSENGER_FILE, output_dir or new_scratch_path(spark, "load")
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every leg and passenger file, and report any missing required columns."""
    leg_summary, passenger_summary = (
        summarize_headers(
            read_headers(read_table(spark, data_dir, table_name), file_format),
            file_format,
        )
        for table_name, file_format in [
            ("leg_file_lines", LEG_FILE),
            ("passenger_file_lines", PASSENGER_FILE),
        ]
    )
    return leg_summary.union(passenger_summary)


def leg_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return unparseable leg lines with their location and reason, for correction upstream."""
    return _store_rejects(
        read_table(spark, data_dir, "leg_file_lines"), LEG_FILE, output_dir
    )


def passenger_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return unparseable passenger lines with their location and reason, for correction upstream."""
    return _store_rejects(
        read_table(spark, data_dir, "passenger_file_lines"), PASSENGER_FILE, output_dir
    )
