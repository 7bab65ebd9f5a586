"""Export passenger profiles and detect ids that may refer to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from legwork.functions.names import name_key, normalize_name
from legwork.operators.cooccurrence import PAIR_COLUMNS, count_shared_groups
from legwork.operators.joins import skew_join
from legwork.operators.similarity import match_within_one_edit
from legwork.plans.legs import (
    ID_COLUMNS,
    rename_pair_columns,
    filter_not_null,
    read_legs,
)
from legwork.plans.reports import FLYERS_LAYOUT, count_flights_per_passenger
from legwork.scratch import materialize, new_scratch_path
from legwork.session import NAMES_PER_ID
from legwork.sources.delimited import ReportLayout, StoredReport
from legwork.sources.tables import read_table

PROFILE_EXPORT_LAYOUT = ReportLayout("profiles", FLYERS_LAYOUT.columns)
_NAME_COLUMNS = ["last_name", "first_name"]


def export_profiles(
    legs: DataFrame, passengers: DataFrame, output_dir: str
) -> DataFrame:
    """Write every profile row with its flight count, overwriting any previous export, and read the result back."""
    export = StoredReport(legs.sparkSession, output_dir, PROFILE_EXPORT_LAYOUT)
    export.write(
        skew_join(
            passengers, count_flights_per_passenger(legs), "passenger_id", "left"
        ).fillna(0, ["n_flights"])
    )
    return export.read()


def build_profile_name_keys(passengers: DataFrame) -> DataFrame:
    """Return distinct (passenger_id, first_key, last_key) for profiles with an id and both names. See ``name_key``."""
    keys = filter_not_null(passengers, ["passenger_id"]).select(
        "passenger_id",
        name_key("first_name").alias("first_key"),
        name_key("last_name").alias("last_key"),
    )
    return materialize(keys.distinct()).filter(
        (F.col("first_key") != "") & (F.col("last_key") != "")
    )


def find_duplicate_names(passengers: DataFrame) -> DataFrame:
    """Find names shared by two or more ids. Each name's ids are returned as an array, which must fit in one row."""
    passenger_ids = F.sort_array(F.collect_list("passenger_id")).alias("passenger_ids")
    names = (
        build_profile_name_keys(passengers)
        .groupBy("first_key", "last_key")
        .agg(F.count("*").alias("n_ids"), passenger_ids)
    )
    return names.filter(F.col("n_ids") > 1)


def find_similar_spellings(
    profiles: DataFrame, name_column: str, block: Sequence[str] = ()
) -> DataFrame:
    """Run ``match_within_one_edit`` on deduplicated ``profiles`` and materialize the result.

    A spelling matches itself only if multiple ids share it.
    """
    singleton_names = (
        profiles.groupBy(*block, name_column)
        .count()
        .filter(F.col("count") == 1)
        .withColumn("distance", F.lit(0))
    )
    return materialize(
        match_within_one_edit(profiles, name_column, block).join(
            singleton_names, [*block, name_column, "distance"], "left_anti"
        )
    )


def find_likely_double_bookings(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Find pairs on the same flight with equal last names and first names within edit distance 1.

    Distinct spellings are matched first. Passengers are then joined on (flight, spelling), so neither a
    full flight nor a common name generates pairs that aren't in the result. That join would duplicate an
    id's flights for each of its names, so ids with many names are matched by name first and their
    shared flights are counted afterwards.
    """
    normalized_names = [
        normalize_name(column).alias(column) for column in _NAME_COLUMNS
    ]
    profiles = filter_not_null(passengers, ["passenger_id"]).select(
        "passenger_id", *normalized_names
    )
    profiles = materialize(
        profiles.filter(
            (F.col("first_name") != "") & (F.col("last_name") != "")
        ).distinct()
    )
    spellings = find_similar_spellings(profiles, "first_name", block=["last_name"])
    candidate_profiles = skew_join(profiles, spellings, _NAME_COLUMNS, "left_semi")
    has_many_names = (F.count("*") > NAMES_PER_ID.value(legs.sparkSession)).alias(
        "has_many_names"
    )
    candidate_ids = materialize(
        candidate_profiles.groupBy("passenger_id").agg(has_many_names)
    )
    candidate_flights = materialize(
        skew_join(
            filter_not_null(legs, ID_COLUMNS).select(*ID_COLUMNS),
            candidate_ids,
            "passenger_id",
        ).distinct()
    )

    min_distance = F.min("distance").alias("name_distance")
    flight_profiles = skew_join(
        candidate_flights.filter("NOT has_many_names"),
        candidate_profiles,
        "passenger_id",
    )
    pairs = _group_name_matches(
        flight_profiles, flight_profiles, spellings, also_on=["flight_id"]
    )
    pairs = pairs.agg(min_distance, F.count_distinct("flight_id").alias("n_together"))
    ids_with_many_names = candidate_ids.filter("has_many_names")
    if not ids_with_many_names.isEmpty():
        candidate_pairs = _group_name_matches(
            skew_join(candidate_profiles, ids_with_many_names, "passenger_id"),
            candidate_profiles,
            spellings,
        ).agg(min_distance)
        pair_counts = count_shared_groups(
            candidate_pairs, candidate_flights.select(*ID_COLUMNS)
        ).select(*pairs.columns)
        pairs = pairs.union(pair_counts.filter(F.col("n_together") > 0))
    return rename_pair_columns(pairs)


def _group_name_matches(
    left: DataFrame, right: DataFrame, spellings: DataFrame, also_on: Sequence[str] = ()
) -> GroupedData:
    """Join two tables on similar names and group the matches, with their ``distance``, by pair of distinct ids."""
    left_variants = skew_join(
        left.select("passenger_id", *_NAME_COLUMNS, *also_on), spellings, _NAME_COLUMNS
    )
    right_names = right.select("passenger_id", *_NAME_COLUMNS, *also_on).toDF(
        "other_id", "last_name", "variant", *also_on
    )
    matches = skew_join(left_variants, right_names, [*also_on, "last_name", "variant"])
    id_columns = ["passenger_id", "other_id"]
    pair_keys = [
        F.least(*id_columns).alias(PAIR_COLUMNS[0]),
        F.greatest(*id_columns).alias(PAIR_COLUMNS[1]),
    ]
    return matches.filter(F.col("passenger_id") != F.col("other_id")).groupBy(
        *pair_keys
    )


def delimited_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all profiles with their flight counts as semicolon-delimited files and read them back losslessly."""
    passengers = read_table(spark, data_dir, "passengers")
    return export_profiles(
        read_legs(spark, data_dir),
        passengers,
        output_dir or new_scratch_path(spark, "export"),
    )


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that are registered under several passenger ids, which may split one person's flight count."""
    return find_duplicate_names(read_table(spark, data_dir, "passengers"))


def double_booked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double bookings: two ids with nearly the same name on the same flight."""
    return find_likely_double_bookings(
        read_legs(spark, data_dir), read_table(spark, data_dir, "passengers")
    )
