"""Next-destination prediction and destination recommendations."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.models.logistic import CUTOFF, fit_logistic_regression
from legwork.operators.joins import repartition_by_row_count, skew_join
from legwork.operators.ranking import top_per_key
from legwork.plans.legs import (
    ID_COLUMNS,
    ROUTE_COLUMNS,
    filter_dated_legs,
    filter_known_routes,
    read_legs,
)
from legwork.scratch import materialize
from legwork.session import BROADCAST_ROWS
from legwork.sources.tables import read_table

# A departure after more than this many days without flying is assumed to be from the passenger's home country.
REST_DAYS = 30
# Smooth each origin's transitions towards overall destination popularity with this many pseudo-travellers.
PRIOR_TRAVELLERS = 500
_HISTORY_ORIGIN_COLUMNS = ["first_origin", "rested_origin", "previous_origin"]


def predict_next_destinations(
    legs: DataFrame, countries: DataFrame, cutoff: date
) -> DataFrame:
    """Return the most likely destination and its probability per (passenger, day, origin) on or after the cutoff.

    A logistic regression scores each candidate on the route's share of departures and on whether it
    matches the passenger's earlier origins. All other countries differ only in route share, so the
    origin's most common destination is the only additional candidate needed.
    """
    flights = (
        filter_known_routes(filter_dated_legs(legs), countries)
        .select(*ID_COLUMNS, "flight_day", *ROUTE_COLUMNS)
        .distinct()
    )
    flights = materialize(_with_history_features(flights))
    is_training = F.col("flight_day") < cutoff
    route_counts = (
        flights.filter(is_training)
        .groupBy("from_country", F.col("to_country").alias("candidate"))
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("from_country"))
    routes = materialize(
        route_counts.select("from_country", "candidate", share.alias("share"))
    )
    top_routes = top_per_key(
        routes, ["from_country"], [F.desc("share"), "candidate"], 1
    )
    top_routes = top_routes.select(
        "from_country", F.col("candidate").alias("usual_destination")
    )

    def with_candidates(departures: DataFrame) -> DataFrame:
        # For an origin unseen in training, fall back to its own code, the only one known to be a valid country.
        candidates = F.array(
            F.coalesce("usual_destination", "from_country"), *_HISTORY_ORIGIN_COLUMNS
        )
        joined = skew_join(departures, top_routes, "from_country", "left")
        joined = joined.withColumn(
            "candidate", F.explode(F.array_distinct(candidates))
        ).filter(F.isnotnull("candidate"))
        return skew_join(joined, routes, ["from_country", "candidate"], "left").fillna(
            0.0, ["share"]
        )

    label = F.col("candidate") == F.col("to_country")
    probability = fit_logistic_regression(
        with_candidates(flights.filter(is_training)), _candidate_features(), label
    )
    scored = with_candidates(
        flights.filter(~is_training).drop("to_country")
    ).withColumn("probability", probability)
    departure_key = ["passenger_id", "flight_day", "from_country"]
    predictions = top_per_key(
        scored, departure_key, [F.desc("probability"), "candidate"], 1
    )
    return predictions.select(
        *departure_key, F.col("candidate").alias("predicted_country"), "probability"
    )


def recommendations(
    legs: DataFrame, countries: DataFrame, cutoff: date, top: int
) -> DataFrame:
    """Return each passenger's ``top`` unvisited countries, ranked by where visitors to the same countries flew next.

    The score is the probability of reaching the destination in one random walk step from a country the
    passenger has visited, weighted by visit frequency. Transitions from countries with few travellers
    are smoothed towards overall popularity, so a single tour group can't dominate them and countries
    with no inbound routes are still ranked.
    """
    valid_legs = filter_known_routes(
        filter_dated_legs(legs, until=cutoff - timedelta(days=1)), countries
    )
    # Aggregate to at most one row per passenger and route, regardless of the number of legs.
    taken = materialize(
        valid_legs.groupBy("passenger_id", *ROUTE_COLUMNS).agg(
            F.count_distinct("flight_day").alias("n_days")
        )
    )
    steps, jumps = _build_walk_transitions(
        materialize(taken.groupBy(*ROUTE_COLUMNS).count()), countries
    )
    can_broadcast = steps.filter("is_origin").count() ** 2 <= BROADCAST_ROWS.value(
        legs.sparkSession
    )
    return (_rank_by_matrix if can_broadcast else _rank_by_join)(
        taken, steps, jumps, top
    )


def _rank_by_matrix(
    taken: DataFrame, steps: DataFrame, jumps: DataFrame, top: int
) -> DataFrame:
    """Rank with a broadcast transition matrix, emitting rows only for each passenger's ``top`` countries."""
    step_rows = steps.collect()
    codes = sorted(step.country_code for step in step_rows if step.is_origin)
    code_to_index = {code: index for index, code in enumerate(codes)}
    step_probs = np.zeros((len(codes) + 1, len(codes)))
    jump_probs = np.ones((len(codes), 1))
    for origin, code, probability, _ in step_rows:
        step_probs[
            code_to_index[origin[0]] if origin else -1, code_to_index[code]
        ] += probability
    for code, probability in jumps.collect():
        jump_probs[code_to_index[code]] = probability
    transition_matrix = taken.sparkSession.sparkContext.broadcast(
        step_probs[:-1] + jump_probs * step_probs[-1]
    )

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        routes = batch["routes"].flatten()
        row = pc.list_parent_indices(batch["routes"]).to_numpy()
        code_array = pa.array(codes, pa.string())
        visits = np.zeros((len(batch), len(codes)))
        for endpoint in ROUTE_COLUMNS:
            np.add.at(
                visits,
                (row, pc.index_in(routes.field(endpoint), code_array).to_numpy()),
                routes.field("n_days").to_numpy(),
            )
        scores = np.where(
            visits > 0,
            -1,
            (visits / visits.sum(1, keepdims=True) @ transition_matrix.value).round(12),
        )
        ranked = np.argsort(-scores, kind="stable")[:, : max(top, 0)]
        row, rank = np.nonzero(np.take_along_axis(visits, ranked, 1) == 0)
        selected = ranked[row, rank]
        columns = {
            "passenger_id": batch["passenger_id"].take(row),
            "place": (rank + 1).astype(np.int32),
        }
        return pa.RecordBatch.from_pydict(
            columns
            | {
                "country_code": code_array.take(selected),
                "score": scores[row, selected],
            }
        )

    by_passenger = repartition_by_row_count(
        taken, ["passenger_id"], taken.count()
    ).groupBy("passenger_id")
    passengers = by_passenger.agg(
        F.collect_list(F.struct(*ROUTE_COLUMNS, "n_days")).alias("routes")
    )
    schema = f"passenger_id {dict(taken.dtypes)['passenger_id']}, place int, country_code string, score double"
    return passengers.mapInArrow(lambda batches: map(rank_batch, batches), schema)


def _rank_by_join(
    taken: DataFrame, steps: DataFrame, jumps: DataFrame, top: int
) -> DataFrame:
    """Rank by joining passengers to transitions, for when the transition matrix is too large to broadcast."""
    endpoints = taken.select(
        "passenger_id",
        F.explode(F.array(*ROUTE_COLUMNS)).alias("from_country"),
        "n_days",
    )
    visits = endpoints.repartition("passenger_id").groupBy(
        "passenger_id", "from_country"
    )
    visits = visits.agg(F.sum("n_days").alias("n_days"))
    share = F.col("n_days") / F.sum("n_days").over(Window.partitionBy("passenger_id"))
    visits = skew_join(visits.withColumn("share", share), jumps, "from_country", "left")
    visits = materialize(visits.fillna(1.0, ["jump"]))
    jump_shares = visits.groupBy("passenger_id").agg(
        F.sum(F.col("share") * F.col("jump")).alias("share")
    )
    origin_shares = visits.select(
        "passenger_id", "share", F.array("from_country").alias("origin")
    )
    origin_shares = origin_shares.union(
        jump_shares.withColumn("origin", _wildcard_origin())
    ).repartition("passenger_id")

    score = F.round(F.sum(F.col("share") * F.col("chance")), 12)
    by_destination = skew_join(origin_shares, steps, "origin").groupBy(
        "passenger_id", "country_code"
    )
    unvisited = by_destination.agg(
        score.alias("score"), F.max("is_origin").alias("is_visited")
    ).filter("NOT is_visited")
    top_countries = top_per_key(
        unvisited, ["passenger_id"], [F.desc("score"), "country_code"], top
    )
    return top_countries.select("passenger_id", "place", "country_code", "score")


def _build_walk_transitions(
    routes: DataFrame, countries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the transitions (origin, country_code, chance, is_origin) and each from_country's ``jump`` probability.

    An origin is either a single-country array or ``_wildcard_origin``, the target of a random jump.
    Each country also has a self-loop, which is used to mark it as visited.
    """
    totals = routes.groupBy("from_country").agg(
        (F.sum("count") + PRIOR_TRAVELLERS).alias("total")
    )
    outbound = skew_join(routes, totals, "from_country")
    outbound = outbound.select(
        F.array("from_country"),
        "to_country",
        F.col("count") / F.col("total"),
        F.lit(False),
    )

    codes = countries.select("country_code").dropna().distinct()
    arrivals = codes.withColumn("count", F.lit(1)).union(
        routes.select("to_country", "count")
    )
    popularity = F.sum("count") / arrivals.agg(F.sum("count")).first()[0]
    prior = (
        arrivals.groupBy("country_code")
        .agg(popularity.alias("chance"))
        .select(_wildcard_origin(), "*", F.lit(False))
    )
    self_loops = codes.select(
        F.array("country_code"), "country_code", F.lit(0.0), F.lit(True)
    )
    steps = (
        outbound.union(prior)
        .union(self_loops)
        .toDF("origin", "country_code", "chance", "is_origin")
    )
    jumps = totals.select(
        "from_country", (PRIOR_TRAVELLERS / F.col("total")).alias("jump")
    )
    return materialize(steps), materialize(jumps)


def _wildcard_origin() -> Column:
    return F.array().cast("array<string>")


def _with_history_features(flights: DataFrame) -> DataFrame:
    """Add ``has_rested`` and three historical origins, derived from each passenger's strictly earlier days."""
    # One row per passenger and day bounds each window partition by the number of calendar days.
    daily_origins = flights.groupBy("passenger_id", "flight_day").agg(
        F.min("from_country").alias("origin")
    )
    window = Window.partitionBy("passenger_id").orderBy("flight_day")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    has_rested = F.coalesce(
        F.datediff("flight_day", F.lag("flight_day").over(window)) > REST_DAYS,
        F.lit(True),
    )
    history = daily_origins.withColumn("has_rested", has_rested).select(
        "passenger_id",
        "flight_day",
        "has_rested",
        F.first("origin").over(preceding).alias("first_origin"),
        F.last(F.when(F.col("has_rested"), F.col("origin")), ignorenulls=True)
        .over(preceding)
        .alias("rested_origin"),
        F.lag("origin").over(window).alias("previous_origin"),
    )
    return skew_join(flights, history, ["passenger_id", "flight_day"])


def _candidate_features() -> list[Column]:
    log_share = F.log(F.col("share") + 1e-3)
    has_rested = F.col("has_rested").cast("int")
    matches = [
        F.col("candidate").eqNullSafe(F.col(column)).cast("int")
        for column in _HISTORY_ORIGIN_COLUMNS
    ]
    return [
        log_share,
        has_rested,
        F.col("from_country").eqNullSafe(F.col("first_origin")),
        *[
            match * factor
            for match in matches
            for factor in (F.lit(1), log_share, has_rested)
        ],
    ]


def next_destination_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a departing passenger's destination from the origin and their travel history."""
    return predict_next_destinations(
        read_legs(spark, data_dir), read_table(spark, data_dir, "countries"), cutoff
    )


def destination_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, top: int = 3
) -> DataFrame:
    """Recommend unvisited countries to each passenger, based on where similar passengers fly."""
    return recommendations(
        read_legs(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        cutoff,
        top,
    )
