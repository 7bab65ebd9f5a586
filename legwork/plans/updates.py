"""Apply leg and passenger updates to stored tables and build the passenger name history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.histories import History
from legwork.plans.legs import (
    ID_COLUMNS,
    filter_dated_legs,
    filter_not_null,
    deduplicate_profiles,
    read_legs,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.feeds import LEG_FEED, PASSENGER_FEED, FeedTable
from legwork.sources.stored import store_table
from legwork.sources.tables import read_table

NAME_COLUMNS = ["first_name", "last_name"]


def name_history(passengers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of passenger names.

    Each version is valid over (``valid_from``, ``valid_to``]; a null bound is open-ended. The initial
    version comes from ``passengers`` and has a null ``update_id``. Erasures have null names.
    """
    name_cols = [
        F.when(~PASSENGER_FEED.is_removal(), F.col(name)).alias(name)
        for name in NAME_COLUMNS
    ]
    valid_from = F.col("changed_at").alias("valid_from")
    changes = PASSENGER_FEED.usable(updates).select(
        "passenger_id", *name_cols, "update_id", valid_from
    )
    versions = changes.unionByName(
        deduplicate_profiles(passengers), allowMissingColumns=True
    )
    desc_sort_keys = {
        "is_first": F.isnull("update_id"),
        "age": F.expr("TIMESTAMP_NTZ '1970-01-01' - valid_from"),
        "reversed_id": F.bitwise_not("update_id"),
    }
    history = History(
        materialize(versions).withColumns(desc_sort_keys),
        ["passenger_id"],
        list(desc_sort_keys),
    )
    return history.lags(["valid_to"], F.col("valid_from")).rows.drop(*desc_sort_keys)


def join_names_as_of(legs: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each distinct (passenger, flight, day) in ``legs`` to the ``name_history`` row valid at 00:00 that day.

    The as-of join unions versions and legs into one timeline, where each version sorts before the legs
    on its first effective day. This avoids comparing each leg with every version of its passenger.
    """
    # A version takes effect the day after the change, unless it was superseded on the day of the change.
    effective_versions = versions.filter(
        F.coalesce(F.to_date("valid_from") < F.to_date("valid_to"), F.lit(True))
    )
    version_events = effective_versions.select(
        "passenger_id",
        F.date_add(F.to_date("valid_from"), 1).alias("flight_day"),
        F.struct(*NAME_COLUMNS, "update_id").alias("version"),
    )
    events = version_events.unionByName(
        filter_dated_legs(legs).select(*ID_COLUMNS, "flight_day"),
        allowMissingColumns=True,
    )
    timeline = History(
        events, ["passenger_id"], ["flight_day", "flight_id"]
    ).last_before("in_force", F.col("version"))
    return filter_not_null(timeline.rows, ["flight_id"]).select(
        *ID_COLUMNS, "flight_day", "in_force.*"
    )


def get_or_create_legs_table(initial_legs: DataFrame, base_dir: str) -> FeedTable:
    """Return the current legs table under ``base_dir``, creating it from ``initial_legs`` if it doesn't exist."""
    legs_table = FeedTable(
        initial_legs.sparkSession, f"{base_dir}/current_legs", LEG_FEED
    )
    legs_table.start_with(initial_legs)
    return legs_table


def merge_leg_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late, corrected and cancelled legs into the stored leg table and return that table."""
    legs_table = get_or_create_legs_table(
        read_legs(spark, data_dir), output_dir or new_scratch_path(spark, "tables")
    )
    legs_table.apply(read_table(spark, data_dir, "leg_updates"))
    return legs_table.read()


def merge_passenger_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current profile per passenger by applying new profiles, name changes and erasures."""
    profiles_table = FeedTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'tables')}/current_profiles",
        PASSENGER_FEED,
    )
    profiles_table.start_with(
        deduplicate_profiles(read_table(spark, data_dir, "passengers"))
    )
    profiles_table.apply(read_table(spark, data_dir, "passenger_updates"))
    return profiles_table.read()


def names_on_flight_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the passenger name history and return each leg with the name valid on its flight date."""
    history = name_history(
        read_table(spark, data_dir, "passengers"),
        read_table(spark, data_dir, "passenger_updates"),
    )
    stored_history = store_table(
        history, f"{output_dir or new_scratch_path(spark, 'tables')}/name_history"
    )
    return join_names_as_of(read_legs(spark, data_dir), stored_history)
