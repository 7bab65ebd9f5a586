"""Approximate aggregations using bounded-size sketches, for when an exact result isn't worth the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.functions.dates import month_start
from legwork.operators.crowds import GroupSizeSplit, filter_by_members
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.operators.neighbours import count_neighbours
from legwork.operators.similarity import find_similar_sets
from legwork.plans.legs import (
    ID_COLUMNS,
    ROUTE_COLUMNS,
    rename_pair_columns,
    filter_dated_legs,
    filter_not_null,
    read_legs,
    seats,
)
from legwork.scratch import materialize, new_scratch_path
from legwork.sources.stored import store_table

# HyperLogLog with 2^13 buckets: at most 4 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13
# A frequent-items sketch of this size has an error below 0.1% of the row count.
TRACKED_KEYS = 4000
# Percentiles have a relative rank error of at most 1 / 10,000.
PERCENTILE_ACCURACY = 10_000


def route_summaries(legs: DataFrame) -> DataFrame:
    """Aggregate legs by route and month into ``n_legs`` and ``passengers``, a mergeable HyperLogLog sketch."""
    by_route = filter_dated_legs(legs, [*ID_COLUMNS, *ROUTE_COLUMNS]).groupBy(
        *ROUTE_COLUMNS, month_start("flight_day").alias("month_start")
    )
    return by_route.agg(
        F.count("*").alias("n_legs"),
        F.hll_sketch_agg("passenger_id", SKETCH_BITS).alias("passengers"),
    )


def estimate_passengers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up ``route_summaries`` into leg counts and estimated passengers per route by month, year and 'all'."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy(*ROUTE_COLUMNS, "period")
        .agg(
            F.sum("n_legs").alias("n_legs"),
            F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias(
                "approx_passengers"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find all values that make up at least ``share`` of their column's non-null rows, in a single scan.

    Less frequent values may also be returned, but none below 3/4 of ``share``.
    """
    top_k = int(1 / (0.75 * share)) + 1
    max_items_tracked = max(TRACKED_KEYS, 30 * top_k)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.expr(
                f"approx_top_k(`{name}`, {top_k}, {max_items_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
            )
            .cast("array<struct<key_value: string, approx_count: bigint>>")
            .alias("top"),
        )
        for name in columns
    ]
    per_column = df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    value_counts = per_column.select("column_name", "n_values", F.inline("top"))
    heavy_hitters = value_counts.filter(
        F.col("approx_count") >= 0.75 * share * F.col("n_values")
    )
    return heavy_hitters.select("column_name", "key_value", "n_values", "approx_count")


def estimate_gap_percentiles(legs: DataFrame) -> DataFrame:
    """Estimate percentiles of the gaps between each passenger's travel days, by the month in which a gap ends."""
    # Deduplicating by passenger and day bounds each window partition by the number of calendar days.
    travel_days = (
        filter_dated_legs(legs).select("passenger_id", "flight_day").distinct()
    )
    previous_day = F.lag("flight_day").over(
        Window.partitionBy("passenger_id").orderBy("flight_day")
    )
    gaps = filter_not_null(
        travel_days.withColumn("gap", F.datediff("flight_day", previous_day)), ["gap"]
    )
    percents = [50, 90, 99]
    estimates = F.percentile_approx(
        "gap", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return gaps.groupBy(month_start("flight_day").alias("month_start")).agg(
        F.count("*").alias("n_gaps"),
        *[
            estimates[index].alias(f"p{percent}_days")
            for index, percent in enumerate(percents)
        ],
    )


def estimate_contact_counts(legs: DataFrame) -> DataFrame:
    """Count each passenger's distinct co-travellers, using an estimate for anyone on a large flight.

    A regular-sized flight's sketch is as big as its passenger list, so an exact count shuffles less than joining
    the sketch to every passenger. The estimate is the cardinality of the union of a passenger's flight sketches,
    minus one. Large-flight sketches are merged once per equivalence class of passengers and joined last, to avoid
    shuffling them once per passenger.
    """
    passenger_flights = materialize(seats(legs))
    size_split = GroupSizeSplit(passenger_flights)

    def merge_flight_sketches(
        target_memberships: DataFrame, all_memberships: DataFrame
    ) -> DataFrame:
        target_flights = materialize(target_memberships.select("group").distinct())
        all_memberships = skew_join(
            all_memberships,
            broadcast_if_small(target_flights, target_flights.count()),
            "group",
            "left_semi",
        )
        flight_sketches = all_memberships.groupBy("group").agg(
            F.hll_sketch_agg("member", SKETCH_BITS).alias("people")
        )
        return (
            skew_join(target_memberships, flight_sketches, "group")
            .groupBy("member")
            .agg(F.hll_union_agg("people").alias("people"))
        )

    passengers = passenger_flights.groupBy(
        F.col("passenger_id").alias("member")
    ).count()
    n_contacts = F.col("n_neighbours")
    passengers = passengers.join(
        count_neighbours(size_split.ordinary), "member", "left"
    )
    if size_split.exist:
        regular_flight_sketches = merge_flight_sketches(
            filter_by_members(size_split.ordinary, size_split.classes),
            size_split.ordinary,
        )
        class_sketches = materialize(
            merge_flight_sketches(size_split.of_leaders, size_split.crowded).toDF(
                "leader", "in_crowds"
            )
        )
        passengers = passengers.join(regular_flight_sketches, "member", "left").join(
            size_split.classes, "member", "left"
        )
        passengers = skew_join(passengers, class_sketches, "leader", "left")
        contact_sketch = F.coalesce(F.hll_union("people", "in_crowds"), "in_crowds")
        n_contacts = F.coalesce(F.hll_sketch_estimate(contact_sketch) - 1, n_contacts)
    return passengers.select("member", "count", n_contacts).toDF(
        "passenger_id", "n_flights", "approx_people_met"
    )


def approx_route_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly route summaries and use them to estimate distinct passengers by month, by year and overall."""
    path = f"{output_dir or new_scratch_path(spark, 'summaries')}/route_summaries"
    return estimate_passengers_by_period(
        store_table(route_summaries(read_legs(spark, data_dir)), path)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find passengers, flights and countries that account for a large share of legs, without counting every key."""
    return find_heavy_hitters(
        read_legs(spark, data_dir), [*ID_COLUMNS, *ROUTE_COLUMNS], share
    )


def approx_flight_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the number of days between passengers' travel days."""
    return estimate_gap_percentiles(read_legs(spark, data_dir))


def approx_similar_travellers(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.6, min_flights: int = 4
) -> DataFrame:
    """Find passengers with nearly the same flight history, without counting every pair on every flight."""
    legs = read_legs(spark, data_dir)
    return rename_pair_columns(
        find_similar_sets(legs, "passenger_id", "flight_id", min_jaccard, min_flights)
    )


def approx_people_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people each passenger has shared a flight with."""
    return estimate_contact_counts(read_legs(spark, data_dir))
