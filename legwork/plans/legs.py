"""Shared definitions for all travel jobs: valid legs, travel order, home country, companions and profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import DATE_PATTERN, parse_day
from legwork.operators.cooccurrence import find_frequent_pairs, find_shared_groups
from legwork.operators.histories import History
from legwork.operators.joins import skew_join
from legwork.scratch import materialize
from legwork.sources.tables import read_table

HOME_COUNTRY = "uk"
# Two passengers are companions if they share more than this many flights.
COMPANION_FLIGHT_THRESHOLD = 3
# Default date range for the daily reports.
FIRST_DAY = date(2016, 7, 1)
LAST_DAY = date(2018, 6, 30)

ID_COLUMNS = ["passenger_id", "flight_id"]
ROUTE_COLUMNS = ["from_country", "to_country"]
PASSENGER_PAIR_COLUMNS = ["passenger1_id", "passenger2_id"]
# Legs have no time of day, so the columns after flight_day break ties to keep the order deterministic.
TRAVEL_ORDER = ["flight_day", "flight_id", *ROUTE_COLUMNS]

_PAIR_COLUMN_RENAMES = {
    "member1": "passenger1_id",
    "member2": "passenger2_id",
    "group": "flight_id",
}


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the ``flight_legs`` table, which has one row per passenger and flight."""
    return read_table(spark, data_dir, "flight_legs")


def with_flight_day(legs: DataFrame) -> DataFrame:
    """Add ``flight_day``, which is null where the ``flight_date`` string is not a valid date."""
    return legs.withColumn("flight_day", parse_day(F.col("flight_date")))


def filter_dated_legs(
    legs: DataFrame,
    required: Sequence[str] = tuple(ID_COLUMNS),
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Keep legs with non-null ``required`` columns and a valid ``flight_day`` from ``since`` through ``until``.

    Accepts ``flight_date`` as a string or a date, or ``flight_day`` as a date, so raw,
    loaded and cleaned legs all work with every transformation.
    """
    flight_day = F.col("flight_day")
    if dict(legs.dtypes).get("flight_date") == "string":
        raw_date = F.col("flight_date")
        # Valid dates start with the year, so these string bounds keep all in-range rows and push down to Parquet.
        if since is not None:
            legs = legs.filter(raw_date > f"{since.year:04d}")
        if until is not None:
            legs = legs.filter(raw_date < f"{until.year:04d}~")
        legs = legs.filter(raw_date.rlike(DATE_PATTERN)).withColumn(
            "flight_date", raw_date.try_cast("date")
        )
    legs = legs.withColumnRenamed("flight_date", "flight_day")
    if since is not None:
        legs = legs.filter(flight_day >= since)
    if until is not None:
        legs = legs.filter(flight_day <= until)
    return filter_not_null(legs, [*required, "flight_day"])


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_known_routes(legs: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep legs whose origin and destination both exactly match a ``country_code``."""
    for endpoint_col in ROUTE_COLUMNS:
        legs = skew_join(
            legs,
            countries.select(F.col("country_code").alias(endpoint_col)),
            endpoint_col,
            "left_semi",
        )
    return legs


def build_travel_history(
    legs: DataFrame, required: Sequence[str] = tuple(ID_COLUMNS)
) -> History:
    """Build each passenger's ordered history from ``filter_dated_legs``, deduplicated on ids, countries and day."""
    return History(
        filter_dated_legs(legs, required).select("passenger_id", *TRAVEL_ORDER),
        ["passenger_id"],
        TRAVEL_ORDER,
    )


def starts_or_ends_in(country: str | Column) -> Column:
    """Return whether a leg starts or ends in ``country``."""
    return (F.col("from_country") == country) | (F.col("to_country") == country)


def seats(legs: DataFrame) -> DataFrame:
    """Return the distinct (passenger_id, flight_id) pairs where both ids are non-null."""
    return filter_not_null(legs, ID_COLUMNS).select(*ID_COLUMNS).distinct()


def filter_legs_by_passengers(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Filter legs to the distinct ``passenger_id`` values in ``passengers`` and materialize the result."""
    return materialize(skew_join(legs, passengers, "passenger_id", "left_semi"))


def get_flight_days(
    dated_legs: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest ``flight_day`` across each flight's legs."""
    return dated_legs.groupBy(*partition_cols, "flight_id").agg(
        F.min("flight_day").alias("flight_day")
    )


def find_companions(
    legs: DataFrame, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """(passenger1_id, passenger2_id, n_together), smaller id first, for pairs sharing over ``more_than`` flights."""
    return rename_pair_columns(
        find_frequent_pairs(legs, "passenger_id", "flight_id", more_than)
    )


def find_shared_flights(
    legs: DataFrame, more_than: int | Column, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair and shared flight, complete for pairs above ``more_than``; see ``find_shared_groups``."""
    return rename_pair_columns(
        find_shared_groups(legs, "passenger_id", "flight_id", more_than, partition_cols)
    )


def rename_pair_columns(pairs: DataFrame) -> DataFrame:
    """Rename a pair operator's generic member and group columns to passenger and flight id columns."""
    return pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES)


def count_companions(
    legs: DataFrame, more_than: int = COMPANION_FLIGHT_THRESHOLD
) -> DataFrame:
    """Return (passenger_id, n_companions) for passengers with at least one companion."""
    partners = find_companions(legs, more_than).select(
        F.explode(F.array(*PASSENGER_PAIR_COLUMNS)).alias("passenger_id")
    )
    return partners.groupBy("passenger_id").agg(F.count("*").alias("n_companions"))


def join_passenger_attributes(
    pairs: DataFrame,
    attributes: DataFrame,
    extra_join_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join per-passenger ``attributes`` to both sides of ``pairs``, as ``<column>1`` and ``<column>2``."""
    for side in "12":
        renames = {
            name: f"{name}{side}"
            for name in attributes.columns
            if name not in extra_join_keys
        }
        renames["passenger_id"] = f"passenger{side}_id"
        pairs = skew_join(
            pairs,
            attributes.withColumnsRenamed(renames),
            [renames["passenger_id"], *extra_join_keys],
            how,
        )
    return pairs


def deduplicate_profiles(passengers: DataFrame) -> DataFrame:
    """Keep the first profile per non-null id, ordered by last name, then first name, with nulls last."""
    sort_key = F.struct(
        F.isnull("last_name"), "last_name", F.isnull("first_name"), "first_name"
    )
    deduplicated = (
        filter_not_null(passengers, ["passenger_id"])
        .groupBy("passenger_id")
        .agg(F.min(sort_key).alias("profile"))
    )
    return deduplicated.select(
        "passenger_id", "profile.first_name", "profile.last_name"
    )
