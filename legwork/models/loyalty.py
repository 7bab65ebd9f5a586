"""Retention models for individual passengers and for pairs who fly together.

Both models train on historical snapshots: features are computed as of an earlier date and labelled with
the activity that followed, up to the cutoff. The same features are then scored as of the cutoff date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.models.logistic import CUTOFF, fit_logistic_regression
from legwork.operators.joins import repartition_by_row_count, skew_join
from legwork.plans.legs import (
    ID_COLUMNS,
    PASSENGER_PAIR_COLUMNS,
    filter_dated_legs,
    get_flight_days,
    read_legs,
    find_shared_flights,
    join_passenger_attributes,
)
from legwork.scratch import materialize, short_lived_shuffles

LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_passenger_retention(
    legs: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return (passenger_id, n_flights, last_day, probability) for flying again within ``horizon_days`` of the cutoff."""
    flights = (
        filter_dated_legs(legs, until=cutoff - timedelta(days=1))
        .groupBy(*ID_COLUMNS)
        .agg(
            F.min("flight_day").alias("flight_day"),
            F.max("flight_day").alias("last_day"),
            F.min(F.xxhash64("from_country")).alias("origin"),
            F.min(F.xxhash64("to_country")).alias("destination"),
        )
    )
    is_before_snapshot = F.col("age") > 0
    sort_key = F.when(is_before_snapshot, F.struct("flight_day", "flight_id"))
    snapshots = _explode_snapshot_dates(
        flights, [cutoff - timedelta(days=offset * horizon_days) for offset in range(4)]
    )
    passengers = snapshots.groupBy("passenger_id", "seen_on").agg(
        *_activity_aggregates("n_flights", horizon_days),
        F.max(F.when(is_before_snapshot, F.col("last_day"))).alias("last_day"),
        (F.min_by("origin", sort_key) != F.max_by("destination", sort_key))
        .cast("int")
        .alias("is_away"),
    )
    passengers = materialize(passengers.filter(F.col("n_flights") > 0))
    features = [
        *_activity_features("n_flights"),
        F.col("is_away"),
        F.col("is_away") * F.exp(-F.col("idle_days") / 30),
        F.log1p("n_flights") * F.log1p("idle_days"),
    ]
    probability = fit_logistic_regression(
        passengers.filter(F.col("seen_on") < cutoff), features, F.col("flies_again")
    )
    cutoff_snapshot = passengers.filter(F.col("seen_on") == cutoff)
    return cutoff_snapshot.select(
        "passenger_id", "n_flights", "last_day", probability.alias("probability")
    )


def predict_pair_retention(
    legs: DataFrame, cutoff: date, horizon_days: int, min_together: int
) -> DataFrame:
    """Return (pair, n_together, probability) for sharing another flight within ``horizon_days`` of the cutoff."""
    with short_lived_shuffles(legs.sparkSession):
        pairs = _build_pair_snapshots(legs, cutoff, horizon_days, min_together)
    features = _activity_features("n_together")
    for combine in (F.least, F.greatest):
        features += [
            F.log1p(combine(f"{name}1", f"{name}2"))
            for name in ("n_own", "n_own_recent", "own_idle")
        ]
        features.append(F.col("n_together") / combine("n_own1", "n_own2"))
    training = pairs.filter(F.col("seen_on") < cutoff)
    probability = fit_logistic_regression(
        training, features, F.col("flies_again"), merge_equal=False
    )
    cutoff_snapshot = pairs.filter(F.col("seen_on") == cutoff)
    return cutoff_snapshot.select(
        *PASSENGER_PAIR_COLUMNS, "n_together", probability.alias("probability")
    )


def _build_pair_snapshots(
    legs: DataFrame, cutoff: date, horizon_days: int, min_together: int
) -> DataFrame:
    """Materialize the activity of each pair and its two passengers as of the cutoff and one horizon earlier."""
    history = materialize(
        filter_dated_legs(legs, until=cutoff - timedelta(days=1))
        .select(*ID_COLUMNS, "flight_day")
        .distinct()
    )
    snapshot_dates = [cutoff, cutoff - timedelta(days=horizon_days)]
    shared_flights = skew_join(
        find_shared_flights(history, min_together - 1),
        materialize(get_flight_days(history)),
        "flight_id",
    )
    shared_flights = materialize(
        shared_flights.select(*PASSENGER_PAIR_COLUMNS, "flight_day")
    )
    # Most pairs have only two or three narrow rows, which are far cheaper to shuffle than partial aggregates.
    by_pair = repartition_by_row_count(
        shared_flights, PASSENGER_PAIR_COLUMNS, shared_flights.count()
    )
    pairs = (
        _explode_snapshot_dates(by_pair, snapshot_dates)
        .groupBy(*PASSENGER_PAIR_COLUMNS, "seen_on")
        .agg(*_activity_aggregates("n_together", horizon_days))
    )
    passenger_activity = (
        _explode_snapshot_dates(history, snapshot_dates)
        .filter(F.col("age") > 0)
        .groupBy("passenger_id", "seen_on")
    )
    passenger_activity = passenger_activity.agg(
        F.count("*").alias("n_own"),
        F.count_if(F.col("age") <= 180).alias("n_own_recent"),
        F.min("age").alias("own_idle"),
    )
    pairs = pairs.filter(F.col("n_together") >= min_together)
    return materialize(
        join_passenger_attributes(pairs, materialize(passenger_activity), ["seen_on"])
    )


def _explode_snapshot_dates(
    flights: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Repeat each row per snapshot date (``seen_on``) and add its ``age`` in days, positive for earlier flights."""
    exploded = flights.withColumn(
        "seen_on", F.explode(F.array(*map(F.lit, snapshot_dates)))
    )
    return exploded.withColumn("age", F.datediff("seen_on", "flight_day"))


def _activity_aggregates(count_column: str, horizon_days: int) -> list[Column]:
    """Return frequency and recency aggregates and the ``flies_again`` label for ``_explode_snapshot_dates`` rows."""
    age = F.col("age")
    return [
        F.count_if(age > 0).alias(count_column),
        F.min(F.when(age > 0, age)).alias("idle_days"),
        F.max(age).alias("known_days"),
        *[
            F.count_if(age.between(1, lookback)).alias(f"n_last_{lookback}")
            for lookback in LOOKBACK_DAYS
        ],
        F.max(age.between(1 - horizon_days, 0)).alias("flies_again"),
    ]


def _activity_features(count_column: str) -> list[Column]:
    active_days = F.col("known_days") - F.col("idle_days")
    count_columns = [
        count_column,
        *[f"n_last_{lookback}" for lookback in LOOKBACK_DAYS],
    ]
    return [
        *map(F.log1p, [*count_columns, "idle_days", "known_days", active_days]),
        F.exp(-F.col("idle_days") / 10),
        active_days / F.col("known_days"),
    ]


def returning_flyer_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, horizon_days: int = 90
) -> DataFrame:
    """Predict which passengers will fly again in the next quarter."""
    return predict_passenger_retention(read_legs(spark, data_dir), cutoff, horizon_days)


def repeat_pair_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = 181,
    min_together: int = 2,
) -> DataFrame:
    """Predict which passenger pairs will fly together again in the next six months."""
    return predict_pair_retention(
        read_legs(spark, data_dir), cutoff, horizon_days, min_together
    )
