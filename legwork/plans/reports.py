"""The five travel reports, each stored as a folder of semicolon-delimited files and computed only if missing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import DateCriterion
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.operators.ranking import top_rows
from legwork.operators.runs import summarize_runs
from legwork.plans.legs import (
    COMPANION_FLIGHT_THRESHOLD,
    HOME_COUNTRY,
    ID_COLUMNS,
    PASSENGER_PAIR_COLUMNS,
    ROUTE_COLUMNS,
    find_companions,
    filter_dated_legs,
    get_flight_days,
    filter_not_null,
    read_legs,
    find_shared_flights,
    starts_or_ends_in,
    build_travel_history,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.delimited import Audit, ReportLayout, StoredReport
from legwork.sources.tables import read_table

# Output layouts, as (column, type, header). Downstream consumers depend on these headers.
MONTHS_LAYOUT = ReportLayout(
    "months",
    [("month", "int", "Month"), ("n_flights", "bigint", "Number of Flights")],
    ascending=["month"],
)
FLYERS_LAYOUT = ReportLayout(
    "flyers",
    [
        ("passenger_id", "bigint", "passengerId"),
        ("n_flights", "bigint", "Number of Flights"),
        ("first_name", "string", "firstName"),
        ("last_name", "string", "lastName"),
    ],
    descending=["n_flights"],
    ascending=["passenger_id", "last_name", "first_name"],
)
RUNS_LAYOUT = ReportLayout(
    "runs",
    [
        ("passenger_id", "bigint", "Passenger ID"),
        ("longest_run", "bigint", "Longest Run"),
    ],
    descending=["longest_run"],
    ascending=["passenger_id"],
)
PAIRS_LAYOUT = ReportLayout(
    "pairs",
    [
        ("passenger1_id", "bigint", "Passenger1 ID"),
        ("passenger2_id", "bigint", "Passenger2 ID"),
        ("n_together", "bigint", "Number of flights together"),
    ],
    descending=["n_together"],
    ascending=PASSENGER_PAIR_COLUMNS,
)
RANGE_PAIRS_LAYOUT = ReportLayout(
    "range_pairs",
    [
        *PAIRS_LAYOUT.columns,
        ("first_together", "date", "From"),
        ("last_together", "date", "To"),
    ],
    descending=["n_together"],
    ascending=PASSENGER_PAIR_COLUMNS,
)


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the five reports. Thresholds are exclusive and both date bounds are inclusive."""

    top: int = 100
    home: str = HOME_COUNTRY
    more_than: int = COMPANION_FLIGHT_THRESHOLD
    range_more_than: int = 5
    since: date | None = date(2017, 1, 1)
    until: date | None = date(2017, 2, 1)


DEFAULT_REPORT_SETTINGS = ReportSettings()


def count_by_date(
    legs: DataFrame,
    bucket_fn: DateCriterion = F.month,
    bucket_column: str = "month",
    distinct: bool = False,
) -> DataFrame:
    """Return (<bucket_column>, n_flights) per date bucket, counting legs, or distinct flights if ``distinct``."""
    n_flights = F.count_distinct("flight_id") if distinct else F.count("*")
    by_bucket = filter_dated_legs(legs, ["flight_id"]).groupBy(
        bucket_fn(F.col("flight_day")).alias(bucket_column)
    )
    return by_bucket.agg(n_flights.alias("n_flights"))


def count_flights_per_passenger(legs: DataFrame) -> DataFrame:
    """(passenger_id, n_flights): each passenger's rows that name a flight, repeats included."""
    return (
        filter_not_null(legs, ["passenger_id"])
        .groupBy("passenger_id")
        .agg(F.count("flight_id").alias("n_flights"))
    )


def rank_top_flyers(
    counts: DataFrame, top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Return the ``top`` rows of ``count_flights_per_passenger``, ranked in ``place``; ties go to the lower ID."""
    return top_rows(counts, [F.desc("n_flights"), "passenger_id"], top)


def get_top_flyer_profiles(
    legs: DataFrame, passengers: DataFrame, top: int = DEFAULT_REPORT_SETTINGS.top
) -> DataFrame:
    """Return one row per profile row of the ``top`` flyers. Flyers without a profile are dropped, not replaced."""
    flyers = broadcast_if_small(
        rank_top_flyers(count_flights_per_passenger(legs), top), top
    )
    return skew_join(passengers, flyers, "passenger_id").select(
        "passenger_id", "n_flights", "first_name", "last_name"
    )


def runs_away_from_home(legs: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Return (passenger_id, longest_run, current_run, n_runs), counting countries on consecutive legs that avoid ``home``."""
    return summarize_runs(
        build_travel_history(legs, required=["passenger_id"]),
        ROUTE_COLUMNS,
        starts_or_ends_in(home),
    )


def find_companions_with_dates(
    dated_legs: DataFrame, more_than: int | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the companion pairs in ``dated_legs``, with the dates of their first and last shared flights."""
    shared_flights = find_shared_flights(dated_legs, more_than, scope)
    with_dates = skew_join(
        shared_flights, get_flight_days(dated_legs, scope), [*scope, "flight_id"]
    )
    pairs = with_dates.groupBy(*scope, "more_than", *PASSENGER_PAIR_COLUMNS).agg(
        F.count("*").alias("n_together"),
        F.min("flight_day").alias("first_together"),
        F.max("flight_day").alias("last_together"),
    )
    return pairs.filter(F.col("n_together") > F.col("more_than")).drop("more_than")


def find_companions_in_range(
    legs: DataFrame, more_than: int, since: date | None, until: date | None
) -> DataFrame:
    """Apply ``find_companions_with_dates`` to the legs from ``since`` through ``until``. ``None`` means unbounded."""
    legs_in_range = filter_dated_legs(legs, since=since, until=until).select(
        *ID_COLUMNS, "flight_day"
    )
    return find_companions_with_dates(materialize(legs_in_range), more_than)


def get_range_report(
    spark: SparkSession,
    store_dir: str,
    more_than: int,
    since: date | None,
    until: date | None,
) -> StoredReport:
    """Return a handle to the date-range pair report in ``store_dir`` for the given parameters."""
    return StoredReport(
        spark,
        store_dir,
        RANGE_PAIRS_LAYOUT,
        more_than=more_than,
        since=since,
        until=until,
    )


class TravelReports:
    """The five reports in one output folder.

    The inputs are callables, invoked only when a report has to be computed. A report is keyed
    by its name and parameters, so new input data needs a new output folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        legs: Callable[[], DataFrame],
        passengers: Callable[[], DataFrame],
        output_dir: str | None = None,
        settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    ):
        folder = output_dir or new_scratch_path(spark, "reports")
        range_params = (settings.range_more_than, settings.since, settings.until)
        reports = [
            (StoredReport(spark, folder, MONTHS_LAYOUT), lambda: count_by_date(legs())),
            (
                StoredReport(spark, folder, FLYERS_LAYOUT, top=settings.top),
                lambda: get_top_flyer_profiles(legs(), passengers(), settings.top),
            ),
            (
                StoredReport(spark, folder, RUNS_LAYOUT, home=settings.home),
                lambda: runs_away_from_home(legs(), settings.home),
            ),
            (
                StoredReport(spark, folder, PAIRS_LAYOUT, more_than=settings.more_than),
                lambda: find_companions(legs(), settings.more_than),
            ),
            (
                get_range_report(spark, folder, *range_params),
                lambda: find_companions_in_range(legs(), *range_params),
            ),
        ]
        self._reports = {
            report.layout.name: (report, compute) for report, compute in reports
        }

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
    ) -> "TravelReports":
        """Create an instance that reads the ``flight_legs`` and ``passengers`` tables in ``data_dir``."""
        legs_loader = partial(read_legs, spark, data_dir)
        passengers_loader = partial(read_table, spark, data_dir, "passengers")
        return cls(spark, cache(legs_loader), passengers_loader, output_dir, settings)

    def stored_names(self) -> list[str]:
        """Return the names of the completed reports."""
        return [
            name for name, (report, _) in self._reports.items() if report.is_stored()
        ]

    def missing_names(self) -> list[str]:
        """Return the names of the reports that have not been computed yet."""
        return [
            name
            for name, (report, _) in self._reports.items()
            if not report.is_stored()
        ]

    def get(self, name: str, audit: Audit | None = None) -> DataFrame:
        """Return a stored report, computing it first if it is missing and previewing it otherwise."""
        report, compute = self._reports[name]
        return report.get_or_compute(compute, audit)

    def run(self, audit: Audit | None = None) -> dict[str, DataFrame]:
        """Run all five reports sequentially and return them by name. Rerunning resumes an interrupted run."""
        return {name: self.get(name, audit) for name in self._reports}


def flights_per_month_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the number of legs in each month of the year, aggregated across all years."""
    return TravelReports.of_tables(spark, data_dir, output_dir).get(MONTHS_LAYOUT.name)


def frequent_flyers_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = DEFAULT_REPORT_SETTINGS.top,
) -> DataFrame:
    """Store and return the passengers with the most legs, with their names."""
    return TravelReports.of_tables(
        spark, data_dir, output_dir, ReportSettings(top=top)
    ).get(FLYERS_LAYOUT.name)


def longest_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Store and return the most countries that each passenger visited in a row without passing through ``home``."""
    return TravelReports.of_tables(
        spark, data_dir, output_dir, ReportSettings(home=home)
    ).get(RUNS_LAYOUT.name)


def flown_together_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_than: int = DEFAULT_REPORT_SETTINGS.more_than,
) -> DataFrame:
    """Store and return the pairs of passengers who shared more than a given number of flights."""
    return TravelReports.of_tables(
        spark, data_dir, output_dir, ReportSettings(more_than=more_than)
    ).get(PAIRS_LAYOUT.name)


def flown_together_in_range_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_than: int = DEFAULT_REPORT_SETTINGS.range_more_than,
    since: date | None = DEFAULT_REPORT_SETTINGS.since,
    until: date | None = DEFAULT_REPORT_SETTINGS.until,
) -> DataFrame:
    """Store and return the pairs who flew together within a date range, with their first and last shared flight dates."""
    settings = ReportSettings(range_more_than=more_than, since=since, until=until)
    return TravelReports.of_tables(spark, data_dir, output_dir, settings).get(
        RANGE_PAIRS_LAYOUT.name
    )
