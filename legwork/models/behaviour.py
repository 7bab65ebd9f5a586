"""Unsupervised models of travel behaviour: passenger segmentation and outlier detection."""

from statistics import NormalDist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.joins import skew_join
from legwork.plans.itineraries import build_itineraries
from legwork.plans.legs import (
    ROUTE_COLUMNS,
    count_companions,
    filter_dated_legs,
    read_legs,
)
from legwork.scratch import checkpoint, materialize

SEGMENT_FEATURES = ["n_flights", "n_destinations", "span_days"]
# k-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
N_STARTS = 3
# Smooth each passenger's averages with this many typical legs, so that one unusual leg can't create an outlier.
PRIOR_LEGS = 3
# A feature's spread is estimated from the gap between its median and this quantile, which is robust to outliers.
UPPER_QUANTILE = 0.8
# Lower bound on each feature's spread, so that small deviations aren't flagged when most passengers are alike.
MIN_SPREAD = {
    "n_legs": 0.5,
    "route_rarity": 0.25,
    "break_share": 0.12,
    "same_day_share": 0.12,
    "n_companions": 0.75,
}


def cluster_passengers(legs: DataFrame, n_segments: int) -> DataFrame:
    """Return each passenger's ``SEGMENT_FEATURES`` and a k-means ``segment`` fitted on their standardised logs."""
    by_passenger = filter_dated_legs(legs).groupBy("passenger_id")
    passengers = materialize(
        by_passenger.agg(
            F.count_distinct("flight_id").alias("n_flights"),
            F.count_distinct("to_country").alias("n_destinations"),
            F.datediff(F.max("flight_day"), F.min("flight_day")).alias("span_days"),
        )
    )
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    moments = passengers.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    scaled = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    if not scaled:
        return passengers.withColumn("segment", F.lit(0))

    vector = array_to_vector(F.array(*scaled))
    # Collapse identical features into one weighted row, so training cost grows far slower than the passenger count.
    training = checkpoint(
        passengers.groupBy(*SEGMENT_FEATURES)
        .count()
        .select(vector.alias("features"), "count")
    )
    models = [
        KMeans(
            k=n_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=2e-3,
            seed=seed,
        ).fit(training)
        for seed in range(N_STARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(passengers.withColumn("features", vector)).drop(
        "features"
    )


def compute_behaviour_features(legs: DataFrame) -> DataFrame:
    """Compute route, frequency and companion features per passenger. Only high values indicate an anomaly."""
    itineraries = materialize(build_itineraries(legs).fillna("", ROUTE_COLUMNS))
    route_counts = itineraries.groupBy(*ROUTE_COLUMNS).count()
    surprisal = -F.log2(F.col("count") / route_counts.agg(F.sum("count")).scalar())
    routes = materialize(route_counts.withColumn("surprise", surprisal))
    mean_surprisal = routes.agg(
        F.try_divide(F.sum(F.col("surprise") * F.col("count")), F.sum("count"))
    ).first()[0]
    smoothed_count = F.count("*") + PRIOR_LEGS
    features = (
        skew_join(itineraries, routes, ROUTE_COLUMNS)
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("n_legs"),
            (F.sum(F.col("surprise") - (mean_surprisal or 0.0)) / smoothed_count).alias(
                "route_rarity"
            ),
            (F.count_if("is_break") / smoothed_count).alias("break_share"),
            (F.count_if(F.col("days_since_previous") == 0) / smoothed_count).alias(
                "same_day_share"
            ),
        )
    )
    return features.join(count_companions(itineraries), "passenger_id", "left").fillna(
        0, ["n_companions"]
    )


def score_outliers(features: DataFrame, min_distance: float) -> DataFrame:
    """Add ``score``, ``main_reason`` and ``is_flagged`` to the output of ``compute_behaviour_features``.

    Each feature is asinh-transformed and converted to a robust z-score using its median and spread. The
    score is the passenger's highest z-score, floored at 0, and is flagged if it is at least
    ``min_distance``. The threshold is absolute, so any number of passengers may be flagged, including none.
    """
    features = materialize(features)
    quantiles = features.agg(
        *[
            F.percentile_approx(F.asinh(name), [0.5, UPPER_QUANTILE])
            for name in MIN_SPREAD
        ]
    )
    z_scores = []
    for (name, min_spread), feature_quantiles in zip(
        MIN_SPREAD.items(), quantiles.first()
    ):
        median, upper = feature_quantiles or (0, 0)
        spread = max(
            (upper - median) / NormalDist().inv_cdf(UPPER_QUANTILE), min_spread
        )
        z_scores.append(
            F.struct(
                ((F.asinh(name) - median) / spread).alias("distance"),
                F.lit(name).alias("name"),
            )
        )
    highest = F.greatest(*z_scores)
    score = F.greatest(highest["distance"], F.lit(0.0))
    return features.withColumns(
        {
            "score": score,
            "main_reason": highest["name"],
            "is_flagged": score >= min_distance,
        }
    )


def traveller_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Segment passengers by flight count, destination count and length of travel history."""
    return cluster_passengers(read_legs(spark, data_dir), n_segments)


def unusual_travellers(
    spark: SparkSession, data_dir: str, min_distance: float = 4.0
) -> DataFrame:
    """Score every passenger against typical behaviour and flag outliers in routes, frequency or companions."""
    return score_outliers(
        compute_behaviour_features(read_legs(spark, data_dir)), min_distance
    )
