"""End-to-end, resumable runs of the five reports, from raw files to stored results."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.parallel import side_by_side
from legwork.plans.legs import filter_dated_legs, read_legs
from legwork.plans.loading import load_legs, load_passengers
from legwork.plans.reports import (
    DEFAULT_REPORT_SETTINGS,
    FLYERS_LAYOUT,
    RUNS_LAYOUT,
    ReportSettings,
    TravelReports,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.line_files import write_lines
from legwork.sources.tables import read_table

# Default file locations, relative to the input folder.
LEG_FILES, PASSENGER_FILES = "legs", "passengers"
# The common schema for all reports: each output column with its type and candidate source columns.
_STACKED_COLUMNS = {
    "id1": ("bigint", ["month", "passenger_id", "passenger1_id"]),
    "id2": ("bigint", ["passenger2_id"]),
    "n": ("bigint", ["n_flights", "longest_run", "n_together"]),
    "first_name": ("string", ["first_name"]),
    "last_name": ("string", ["last_name"]),
}


class RunAbortedError(Exception):
    """Raised by an audit callback to abort a run before the audited report is committed."""


def run_reports_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    leg_files: str = LEG_FILES,
    passenger_files: str = PASSENGER_FILES,
) -> dict[str, DataFrame]:
    """Load the CSV files in ``input_dir``, store the five reports and return them by name.

    ``leg_files`` and ``passenger_files`` each name a file, a folder or a glob pattern in ``input_dir``.
    The typed tables and the quarantine are also written to ``output_dir``. Existing reports are
    reused, and only the files needed by missing reports are read. If no file for a needed input has
    the required columns, ``NoUsableFileError`` lists them and no report is stored.
    """
    legs_loader = partial(load_legs, spark, f"{input_dir}/{leg_files}", output_dir)
    passengers_loader = partial(
        load_passengers, spark, f"{input_dir}/{passenger_files}", output_dir
    )
    return _load_and_report(spark, legs_loader, passengers_loader, output_dir, settings)


def _load_and_report(
    spark: SparkSession,
    legs_loader: Callable[[], DataFrame],
    passengers_loader: Callable[[], DataFrame],
    output_dir: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> dict[str, DataFrame]:
    """Load the inputs needed by the missing reports in parallel, then compute those reports in parallel."""
    loaded: dict[Callable, DataFrame] = {}
    reports = TravelReports(
        spark,
        lambda: loaded[legs_loader],
        lambda: loaded[passengers_loader],
        output_dir,
        settings,
    )
    missing = reports.missing_names()
    loaders = [
        loader
        for loader, is_needed in [
            (legs_loader, missing),
            (passengers_loader, FLYERS_LAYOUT.name in missing),
        ]
        if is_needed
    ]
    loaded.update(zip(loaders, side_by_side(spark, loaders)))
    computed = dict(
        zip(
            missing,
            side_by_side(spark, [partial(reports.get, name) for name in missing]),
        )
    )
    return {
        name: computed[name] if name in computed else reports.get(name)
        for name in reports.stored_names()
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union several reports into one DataFrame of (report, id1, id2, n, first_name, last_name)."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        columns = [F.lit(name).alias("report")]
        for target_column, (data_type, source_columns) in _STACKED_COLUMNS.items():
            value = next(
                (F.col(source) for source in source_columns if source in df.columns),
                F.lit(None),
            )
            columns.append(value.cast(data_type).alias(target_column))
        return df.select(*columns)

    return reduce(
        DataFrame.union, [align_schema(name, df) for name, df in reports.items()]
    )


def travel_reports_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived leg and passenger files, run the five reports on them, and return all their rows."""
    output_dir = output_dir or new_scratch_path(spark, "reports")

    def restore_and_load(
        table_name: str, loader: Callable[..., DataFrame]
    ) -> DataFrame:
        folder = new_scratch_path(spark, "files")
        write_lines(read_table(spark, data_dir, table_name), folder)
        return loader(spark, folder, output_dir, needs_a_file=False)

    legs_loader = partial(restore_and_load, "leg_file_lines", load_legs)
    passengers_loader = partial(
        restore_and_load, "passenger_file_lines", load_passengers
    )
    return union_reports(
        _load_and_report(spark, legs_loader, passengers_loader, output_dir)
    )


def travel_reports_resume(
    spark: SparkSession, data_dir: str, stop_at: str = RUNS_LAYOUT.name
) -> DataFrame:
    """Simulate a restart: abort a run with one report unfinished, rerun, and return which reports were reused."""
    # The reports scan the legs many times, so parse the dates once up front, as loading from files does.
    legs = materialize(filter_dated_legs(read_legs(spark, data_dir)))
    passengers = read_table(spark, data_dir, "passengers")
    reports = TravelReports(
        spark, lambda: legs, lambda: passengers, new_scratch_path(spark, "reports")
    )

    def abort_at_report(name: str, _df: DataFrame) -> None:
        if name == stop_at:
            raise RunAbortedError(name)

    with suppress(RunAbortedError):
        reports.run(audit=abort_at_report)
    reused_names = reports.stored_names()
    summaries = [
        union_reports({name: df}).select(
            F.lit(name).alias("report"),
            F.lit(name in reused_names).alias("reused"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        )
        for name, df in reports.run().items()
    ]
    return reduce(DataFrame.union, summaries)
