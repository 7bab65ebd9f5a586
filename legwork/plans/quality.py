"""Input data quality: column profiling, rule violations, conflicting flights, and a store of cleaned legs."""

import string
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import parse_day
from legwork.operators.joins import skew_join
from legwork.plans.legs import (
    ID_COLUMNS,
    ROUTE_COLUMNS,
    filter_dated_legs,
    filter_not_null,
    read_legs,
    with_flight_day,
)
from legwork.plans.reports import DEFAULT_REPORT_SETTINGS, find_companions_in_range
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.stored import PartitionedTable, store_table
from legwork.sources.tables import LEG_COLUMNS, read_table

CLEAN_LEG_SCHEMA = (
    "passenger_id bigint, flight_id bigint, from_country string, to_country string, flight_day date, "
    "year int, month int"
)
_FLIGHT_ATTRIBUTES = ["flight_day", *ROUTE_COLUMNS]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of ``tables``, with row, null, distinct and blank counts and maximum string length."""

    def profile_column(
        table_name: str, df: DataFrame, column: str, data_type: str
    ) -> DataFrame:
        value = F.col("value")
        string_value = value if data_type == "string" else F.lit(None).cast("string")
        return (
            df.groupBy(F.col(column).alias("value"))
            .count()
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                _total(F.col("count")).alias("n_rows"),
                _total(F.when(value.isNull(), F.col("count"))).alias("n_null"),
                F.count(value).alias("n_distinct"),
                _total(F.when(F.trim(string_value) == "", F.col("count"))).alias(
                    "n_blank"
                ),
                F.max(F.length(string_value)).alias("max_length"),
            )
        )

    profiles = [
        profile_column(name, df, *column)
        for name, df in tables.items()
        for column in df.dtypes
    ]
    return reduce(DataFrame.union, profiles)


def count_rule_violations(
    legs: DataFrame, passengers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return (rule_name, n_failed, n_rows) for each data quality rule. A leg may violate several rules."""
    leg_counts = legs.groupBy(*LEG_COLUMNS).count()
    profiles = (
        passengers.select("passenger_id")
        .distinct()
        .withColumn("has_profile", F.lit(True))
    )
    enriched_legs = skew_join(leg_counts, profiles, "passenger_id", "left")
    for route_column in ROUTE_COLUMNS:
        country_codes = countries.select(
            F.col("country_code").alias(route_column),
            F.lit(True).alias(f"knows_{route_column}"),
        )
        enriched_legs = skew_join(enriched_legs, country_codes, route_column, "left")
    rules = {
        "null_passenger": F.isnull("passenger_id"),
        "null_flight": F.isnull("flight_id"),
        "bad_date": F.isnull(parse_day(F.col("flight_date"))),
        "unknown_from": F.isnull("knows_from_country"),
        "unknown_to": F.isnull("knows_to_country"),
        "same_country": F.col("from_country") == F.col("to_country"),
        "no_profile": F.isnotnull("passenger_id") & F.isnull("has_profile"),
    }
    totals = enriched_legs.agg(
        _total(F.col("count")).alias("n_rows"),
        *[
            _total(F.when(is_violated, F.col("count"))).alias(name)
            for name, is_violated in rules.items()
        ],
        _total(F.col("count") - 1).alias("repeated_row"),
    )
    return totals.unpivot("n_rows", None, "rule_name", "n_failed").select(
        "rule_name", "n_failed", "n_rows"
    )


def find_conflicting_flights(legs: DataFrame) -> DataFrame:
    """Return each (day, route) variant of flights that have several. ``is_main`` flags the one with the most legs."""
    counts = [
        F.count("*").alias("n_legs"),
        F.count_distinct("passenger_id").alias("n_passengers"),
    ]
    variants = materialize(
        filter_dated_legs(legs, ["flight_id", *ROUTE_COLUMNS])
        .groupBy("flight_id", *_FLIGHT_ATTRIBUTES)
        .agg(*counts)
    )
    sort_key = F.struct(-F.col("n_legs"), *_FLIGHT_ATTRIBUTES)
    flights = variants.groupBy("flight_id").agg(
        F.min(sort_key).alias("main"), F.count("*").alias("n_variants")
    )
    conflicts = skew_join(
        variants, flights.filter(F.col("n_variants") > 1), "flight_id"
    )
    return conflicts.select(
        *variants.columns, (sort_key == F.col("main")).alias("is_main")
    )


def clean_legs(legs: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned, deduplicated legs, and the rejected legs with their original values and a ``reason``.

    Country codes are trimmed, lowercased and validated. A missing or invalid country or day is imputed
    with the most frequent value on the same flight, breaking ties by the smallest value.
    """
    normalized = with_flight_day(filter_not_null(legs, ID_COLUMNS)).select(
        *ID_COLUMNS, *_FLIGHT_ATTRIBUTES
    )
    for route_column in ROUTE_COLUMNS:
        normalized = normalized.withColumn(
            "code",
            F.translate(
                F.trim(route_column), string.ascii_uppercase, string.ascii_lowercase
            ),
        )
        country_codes = countries.select("country_code", "country_code").toDF(
            "code", route_column
        )
        normalized = skew_join(
            normalized.drop(route_column), country_codes, "code", "left"
        ).drop("code")
    normalized = materialize(normalized.select(*ID_COLUMNS, *_FLIGHT_ATTRIBUTES))
    incomplete = normalized.filter(
        " OR ".join(f"{name} IS NULL" for name in _FLIGHT_ATTRIBUTES)
    )
    flight_modes = materialize(_compute_flight_modes(normalized))
    imputed_columns = [
        F.coalesce(name, f"usual_{name}").alias(name) for name in _FLIGHT_ATTRIBUTES
    ]
    imputed = filter_not_null(
        skew_join(incomplete, flight_modes, "flight_id").select(
            *ID_COLUMNS, *imputed_columns
        ),
        ["flight_day"],
    )
    cleaned = (
        filter_not_null(normalized, _FLIGHT_ATTRIBUTES)
        .union(imputed)
        .select(*ID_COLUMNS, *ROUTE_COLUMNS, "flight_day")
        .distinct()
    )
    return cleaned, _find_invalid_legs(
        legs, flight_modes.filter(F.isnull("usual_flight_day"))
    )


class CleanLegStore:
    """Cleaned legs partitioned by year and month, so that date-range reports can use partition pruning."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = PartitionedTable(
            spark, f"{path}/clean_legs", CLEAN_LEG_SCHEMA, ["year", "month"]
        )

    def load(self, legs: DataFrame, countries: DataFrame) -> None:
        """Clean ``legs``, quarantine the rejected rows and overwrite the affected monthly partitions."""
        cleaned, rejected = clean_legs(legs, countries)
        store_table(rejected, f"{self.path}/quarantine/unusable_legs")
        partition_columns = {
            "year": F.year("flight_day"),
            "month": F.month("flight_day"),
        }
        self.table.replace_partitions(cleaned.withColumns(partition_columns))

    def read(self, since: date = date.min, until: date = date.max) -> DataFrame:
        """Read all legs from the monthly partitions that overlap the date range."""
        month_index = F.col("year") * 12 + F.col("month")
        overlaps_range = month_index.between(
            since.year * 12 + since.month, until.year * 12 + until.month
        )
        return self.table.read().filter(overlaps_range).drop("year", "month")


def _find_invalid_legs(legs: DataFrame, undated_flights: DataFrame) -> DataFrame:
    """Return the legs that have a null id or belong to ``undated_flights``, with the rejection ``reason``."""
    legs_without_id = legs.filter(F.isnull("passenger_id") | F.isnull("flight_id"))
    undated_legs = with_flight_day(filter_not_null(legs, ID_COLUMNS)).filter(
        F.isnull("flight_day")
    )
    undated_flight_legs = skew_join(
        undated_legs, undated_flights, "flight_id", "left_semi"
    ).select(*legs.columns)
    reason = F.when(F.isnull("passenger_id"), "no_passenger_id").when(
        F.isnull("flight_id"), "no_flight_id"
    )
    return legs_without_id.union(undated_flight_legs).withColumn(
        "reason", reason.otherwise("no_day")
    )


def _compute_flight_modes(legs: DataFrame) -> DataFrame:
    """Compute the mode (most frequent non-null value) of each attribute per flight, as ``usual_<name>``."""
    variants = legs.groupBy("flight_id", *_FLIGHT_ATTRIBUTES).count()
    attribute_groups = variants.groupingSets(
        [["flight_id", name] for name in _FLIGHT_ATTRIBUTES],
        "flight_id",
        *_FLIGHT_ATTRIBUTES,
    )
    mode_columns = [
        F.min(F.when(F.isnotnull(name), F.struct(-F.col("votes"), name)))[name].alias(
            f"usual_{name}"
        )
        for name in _FLIGHT_ATTRIBUTES
    ]
    return (
        attribute_groups.agg(F.sum("count").alias("votes"))
        .groupBy("flight_id")
        .agg(*mode_columns)
    )


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _load_clean_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, renew: bool
) -> CleanLegStore:
    store = CleanLegStore(spark, output_dir or new_scratch_path(spark, "clean"))
    if renew or not store.table.is_stored():
        store.load(read_legs(spark, data_dir), read_table(spark, data_dir, "countries"))
    return store


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the column types of the leg and passenger tables and profile every column."""
    return profile_columns(
        {
            name: read_table(spark, data_dir, name)
            for name in ["flight_legs", "passengers"]
        }
    )


def leg_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legs that violate each data quality rule and would distort the reports."""
    passengers, countries = (
        read_table(spark, data_dir, name) for name in ["passengers", "countries"]
    )
    return count_rule_violations(read_legs(spark, data_dir), passengers, countries)


def flight_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight ids with conflicting days or routes, since these produce false-positive companion pairs."""
    return find_conflicting_flights(read_legs(spark, data_dir))


def clean_legs_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the legs, write them partitioned by month and return the stored table.

    Missing values are imputed from other legs of the same flight.
    """
    return _load_clean_store(spark, data_dir, output_dir, renew=True).read()


def flown_together_on_clean_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_than: int = DEFAULT_REPORT_SETTINGS.range_more_than,
    since: date = DEFAULT_REPORT_SETTINGS.since,
    until: date = DEFAULT_REPORT_SETTINGS.until,
) -> DataFrame:
    """Run the date-range pair report on the cleaned legs, including those with an imputed date.

    The store in ``output_dir`` is built only if it doesn't exist; use ``clean_legs_store`` to refresh it.
    """
    store = _load_clean_store(spark, data_dir, output_dir, renew=False)
    return find_companions_in_range(store.read(since, until), more_than, since, until)
