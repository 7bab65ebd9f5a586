"""Check that the models beat simple baselines on a holdout period without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from legwork.models import behaviour, destinations, forecast, identity, loyalty
from legwork.models.logistic import CUTOFF, fit_logistic_regression
from legwork.plans.legs import filter_dated_legs, read_legs
from legwork.sources.tables import read_table
from tests.support import (
    query_duckdb,
    create_legs_df,
    collect_sorted_rows,
    create_table_df,
)

pytestmark = pytest.mark.side_by_side


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels, dtype=bool)
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_next_destination_beats_most_frequent_baseline(spark, medium_tables):
    [(n_invalid, n_correct, n_baseline_correct)] = query_duckdb(
        medium_tables,
        """
        WITH flown AS (
            SELECT DISTINCT * FROM dated_legs
            WHERE from_country IN (SELECT country_code FROM countries)
              AND to_country IN (SELECT country_code FROM countries)
        ), baseline AS (
            SELECT from_country, to_country AS usual FROM flown WHERE flight_day < '2018-01-01' GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY from_country ORDER BY count(*) DESC, to_country) = 1
        ), truth AS (
            SELECT passenger_id, flight_day, from_country, list(to_country) AS reached
            FROM flown WHERE flight_day >= '2018-01-01' GROUP BY ALL
        )
        SELECT count(*) FILTER (reached IS NULL OR (probability BETWEEN 0 AND 1) IS NOT TRUE),
               count(*) FILTER (predicted_country IN reached), count(*) FILTER (usual IN reached)
        FROM truth FULL JOIN result USING (passenger_id, flight_day, from_country)
        LEFT JOIN baseline USING (from_country)
        """,
        result=destinations.next_destination_model(spark, medium_tables),
    )
    assert n_invalid == 0
    assert n_correct > n_baseline_correct


def test_returning_flyer_auc_beats_recency_baseline(spark, medium_tables):
    rows = query_duckdb(
        medium_tables,
        """
        WITH truth AS (
            SELECT passenger_id, count(DISTINCT flight_id) FILTER (flight_day < '2018-01-01') AS n_flights,
                   max(flight_day) FILTER (flight_day < '2018-01-01') AS last_day,
                   bool_or(flight_day BETWEEN '2018-01-01' AND '2018-03-31') AS came_back
            FROM dated_legs GROUP BY ALL HAVING n_flights > 0
        )
        SELECT probability, epoch(last_day), came_back
        FROM truth FULL JOIN result USING (passenger_id, n_flights, last_day)
        """,
        result=loyalty.returning_flyer_model(spark, medium_tables),
    )
    probabilities, last_days, labels = zip(*rows)
    assert None not in probabilities + labels
    assert compute_roc_auc(probabilities, labels) > compute_roc_auc(last_days, labels)


def test_repeat_pair_auc_beats_frequency_baseline(spark, medium_tables):
    rows = query_duckdb(
        medium_tables,
        """
        WITH aboard AS (
            SELECT DISTINCT passenger_id, flight_id, flight_day >= '2018-01-01' AS is_later
            FROM dated_legs WHERE flight_day <= '2018-06-30'
        ), truth AS (
            SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
                   count(*) FILTER (NOT is_later) AS n_together, bool_or(is_later) AS met_again
            FROM aboard a JOIN aboard b USING (flight_id, is_later)
            WHERE a.passenger_id < b.passenger_id GROUP BY 1, 2 HAVING n_together >= 2
        )
        SELECT probability, n_together, met_again
        FROM truth FULL JOIN result USING (passenger1_id, passenger2_id, n_together)
        """,
        result=loyalty.repeat_pair_model(spark, medium_tables),
    )
    probabilities, counts, labels = zip(*rows)
    assert None not in probabilities + labels
    assert compute_roc_auc(probabilities, labels) > compute_roc_auc(counts, labels)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_tables):
    [(n_rows, n_countries, min_forecast, model_sse, last_week_sse, zero_sse)] = (
        query_duckdb(
            medium_tables,
            """
        WITH daily AS (
            SELECT from_country AS country_code, flight_day AS calendar_day, count(flight_id) AS n
            FROM legs_with_day GROUP BY ALL
        ), compared AS (
            SELECT forecast_legs, coalesce(truth.n, 0) AS n, coalesce(last_week.n, 0) AS repeated
            FROM result LEFT JOIN daily truth USING (country_code, calendar_day)
            LEFT JOIN daily last_week ON last_week.country_code = result.country_code
             AND last_week.calendar_day = DATE '2018-05-27' + ((result.calendar_day - DATE '2018-06-03') % 7)::INT
        )
        SELECT count(forecast_legs), (SELECT count(*) FROM countries), min(forecast_legs),
               sum((n - forecast_legs) ** 2), sum((n - repeated) ** 2), sum(n ** 2)
        FROM compared
        """,
            result=forecast.departure_forecast(spark, medium_tables),
        )
    )
    assert n_rows == 28 * n_countries
    assert min_forecast >= 0
    assert model_sse < min(last_week_sse, zero_sse)


def test_segment_clusters_are_compact_and_converged(spark, medium_tables):
    result = behaviour.traveller_segments(spark, medium_tables).toPandas()
    expected_features = query_duckdb(
        medium_tables,
        """SELECT passenger_id, count(DISTINCT flight_id), count(DISTINCT to_country), max(flight_day) - min(flight_day)
           FROM dated_legs GROUP BY ALL""",
    )
    assert sorted(
        result.drop(columns="segment").itertuples(index=False, name=None)
    ) == sorted(expected_features)

    points = np.log1p(result[behaviour.SEGMENT_FEATURES].to_numpy(dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = result["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.2 * (points**2).sum()
    )


def test_recommendations_are_unvisited_and_competitive_with_popularity_baseline(
    spark, medium_tables
):
    [
        (
            n_rows,
            n_expected_rows,
            n_visited,
            n_rank_inversions,
            n_hits,
            n_baseline_hits,
            n_different,
        )
    ] = query_duckdb(
        medium_tables,
        """
        WITH flown AS (
            SELECT * FROM dated_legs
            WHERE from_country IN (SELECT country_code FROM countries)
              AND to_country IN (SELECT country_code FROM countries)
        ), visited AS (
            SELECT DISTINCT passenger_id, unnest([from_country, to_country]) AS country_code
            FROM flown WHERE flight_day < '2018-01-01'
        ), later AS (
            SELECT passenger_id, to_country AS country_code FROM flown WHERE flight_day >= '2018-01-01'
        ), baseline AS (
            SELECT passenger_id, country_code
            FROM (FROM (SELECT DISTINCT passenger_id FROM visited),
                       (SELECT country_code, count(*) AS n FROM visited GROUP BY ALL))
            ANTI JOIN visited USING (passenger_id, country_code)
            QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY n DESC, country_code) <= 3
        )
        SELECT (SELECT count(DISTINCT (passenger_id, country_code)) FROM result WHERE isfinite(score)),
               (SELECT sum(least(3, (SELECT count(*) FROM countries) - n))
                FROM (SELECT count(*) AS n FROM visited GROUP BY passenger_id)),
               (SELECT count(*) FROM result SEMI JOIN visited USING (passenger_id, country_code)),
               (SELECT count(*) FROM result a JOIN result b USING (passenger_id)
                WHERE a.place < b.place AND a.score < b.score),
               (SELECT count(*) FROM result SEMI JOIN later USING (passenger_id, country_code)),
               (SELECT count(*) FROM baseline SEMI JOIN later USING (passenger_id, country_code)),
               (SELECT count(*) FROM result ANTI JOIN baseline USING (passenger_id, country_code))
        """,
        result=destinations.destination_recommendations(spark, medium_tables),
    )
    assert n_rows == n_expected_rows
    assert n_visited == n_rank_inversions == 0
    assert n_hits >= 0.85 * n_baseline_hits
    assert n_different > 0


@pytest.mark.parametrize(
    "predict",
    [
        lambda legs, countries: loyalty.predict_passenger_retention(legs, CUTOFF, 90),
        lambda legs, countries: loyalty.predict_pair_retention(legs, CUTOFF, 181, 2),
        lambda legs, countries: destinations.recommendations(
            legs, countries, CUTOFF, 3
        ),
        lambda legs, countries: forecast.forecast_departures(
            legs, countries, date(2017, 12, 31), 28
        ),
    ],
    ids=["returning flyers", "repeat pairs", "recommendations", "forecast"],
)
def test_legs_after_cutoff_do_not_affect_predictions(spark, small_tables, predict):
    legs = read_legs(spark, small_tables)
    countries = read_table(spark, small_tables, "countries")
    with_future = collect_sorted_rows(predict(legs, countries))
    without_future = collect_sorted_rows(
        predict(
            filter_dated_legs(legs, [], until=date(2017, 12, 31)).repartition(3),
            countries,
        )
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future], abs=1e-9
    )


def test_next_destination_has_no_same_day_leakage(spark, small_tables):
    countries = read_table(spark, small_tables, "countries")
    [(last_day,)] = query_duckdb(
        small_tables,
        "SELECT mode(flight_day) FROM dated_legs WHERE flight_day >= '2018-01-01'",
    )
    legs = filter_dated_legs(read_legs(spark, small_tables), until=last_day)
    is_rerouted = (F.col("flight_day") == last_day) & F.col("to_country").isin(
        countries.select("country_code")
    )
    rerouted = legs.withColumn(
        "to_country", F.when(is_rerouted, "uk").otherwise(F.col("to_country"))
    )
    predictions = [
        destinations.predict_next_destinations(df, countries, CUTOFF).drop(
            "probability"
        )
        for df in (legs, rerouted)
    ]
    assert predictions[0].where(F.col("flight_day") == last_day).count() > 0
    assert collect_sorted_rows(predictions[0]) == collect_sorted_rows(predictions[1])


def test_logistic_regression_returns_smoothed_rate_for_single_class(spark):
    training_df = spark.range(8)
    probability = fit_logistic_regression(training_df, [F.col("id")], F.lit(True))
    assert training_df.select(probability).first()[0] == pytest.approx(0.9)


def test_logistic_regression_fits_constant_duplicate_and_perfectly_separating_features(
    spark,
):
    training_df = spark.range(100_000).select((F.col("id") < 10).alias("outcome"))
    probability = fit_logistic_regression(
        training_df, [F.lit(0), F.lit(0.3), *[F.col("outcome")] * 2], F.col("outcome")
    )
    probability_by_label = dict(
        training_df.select("outcome", probability).distinct().collect()
    )
    assert probability_by_label == pytest.approx({False: 0, True: 1}, abs=0.01)


@pytest.mark.parametrize(
    "job",
    [
        loyalty.returning_flyer_model,
        loyalty.repeat_pair_model,
        destinations.next_destination_model,
    ],
)
def test_edge_case_rows_produce_valid_probabilities(spark, odd_tables, job):
    probabilities = [row.probability for row in job(spark, odd_tables).collect()]
    assert probabilities
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_flags_injected_outlier_with_low_overall_flag_rate(spark, medium_tables):
    # Synthetic outlier: one passenger with forty unconnected legs in four days.
    outlier_legs = create_legs_df(
        spark,
        [(-1, -n, f"x{n}", f"y{n}", f"2017-03-{1 + n % 4}") for n in range(1, 41)],
    )
    features = behaviour.compute_behaviour_features(
        read_legs(spark, medium_tables).union(outlier_legs)
    )
    result = behaviour.score_outliers(features, 4).toPandas().set_index("passenger_id")
    assert result.loc[-1, "is_flagged"]
    assert result["score"].rank(ascending=False)[-1] <= 3
    assert result["is_flagged"].mean() <= 0.01


def generate_baseline_legs(n_passengers):
    """Generate one to three synthetic solo round trips per passenger, with legs a week apart."""
    rng, legs = random.Random(0), []
    for passenger_id in range(n_passengers):
        stops = [
            "uk",
            *(
                stop
                for _ in range(rng.randint(1, 3))
                for stop in (rng.choice(["fr", "de", "it"]), "uk")
            ),
        ]
        legs += make_trip_legs(passenger_id, stops)
    return legs


def make_trip_legs(passenger_id, stops, days_apart=7, first_flight=None):
    first_flight = 1000 * passenger_id if first_flight is None else first_flight
    days = (
        str(date(2017, 1, 1) + timedelta(days=step * days_apart))
        for step in range(len(stops))
    )
    return [
        (passenger_id, first_flight + step, *leg)
        for step, leg in enumerate(zip(stops, stops[1:], days))
    ]


def get_flagged_passengers(spark, legs):
    result = behaviour.score_outliers(
        behaviour.compute_behaviour_features(create_legs_df(spark, legs)), 4
    )
    return dict(
        result.where("is_flagged").select("passenger_id", "main_reason").collect()
    )


def test_flags_each_outlier_type_with_expected_reason(spark):
    crew = range(-40, -20)
    outlier_legs = [
        *make_trip_legs(-1, ["uk", "fr"] * 60),
        *make_trip_legs(-2, [f"x{index}" for index in range(6)]),
        *[(*leg[:2], "uk", "fr", leg[4]) for leg in make_trip_legs(-3, range(10))],
        *make_trip_legs(-4, ["uk", "fr"] * 5, days_apart=0),
        *[
            leg
            for passenger_id in crew
            for leg in make_trip_legs(passenger_id, ["uk", "de"] * 3, first_flight=-900)
        ],
    ]
    reasons = {
        -1: "n_legs",
        -2: "route_rarity",
        -3: "break_share",
        -4: "same_day_share",
    }
    assert get_flagged_passengers(
        spark, generate_baseline_legs(400) + outlier_legs
    ) == reasons | dict.fromkeys(crew, "n_companions")


def test_flags_outlier_in_small_sample_and_none_in_baseline_data(spark):
    assert get_flagged_passengers(
        spark,
        generate_baseline_legs(8) + make_trip_legs(-1, ["uk", "fr"] * 5, days_apart=0),
    ) == {-1: "same_day_share"}
    assert get_flagged_passengers(spark, generate_baseline_legs(2000)) == {}


def test_forecast_uses_all_days_uncapped_and_tolerates_outlier_year(spark):
    countries = create_table_df(
        spark, "countries", [("uk", "U", "A"), ("fr", "F", "A")]
    )
    daily_legs = [
        (1, day, "uk", "fr", str(date(2017, 1, 1) + timedelta(days=day)))
        for day in range(365)
    ]

    def compute_forecast_totals(*extra_legs):
        forecast_df = forecast.forecast_departures(
            create_legs_df(spark, [*daily_legs, *extra_legs]),
            countries,
            date(2017, 12, 31),
            7,
        )
        return dict(forecast_df.groupBy("country_code").sum("forecast_legs").collect())

    assert compute_forecast_totals((1, 1, "fr", "uk", "0217-01-01")) == pytest.approx(
        {"uk": 7, "fr": 0}
    )
    assert compute_forecast_totals((1, 1, "fr", "uk", "2017-01-01"))["fr"] > 0.005
    spike = (1, 1, "fr", "uk", "2017-12-01")
    assert (
        compute_forecast_totals(*[spike] * 40)["fr"]
        > 1.8 * compute_forecast_totals(*[spike] * 20)["fr"]
    )


def generate_duplicate_passengers(n_people):
    """Generate profiles and legs for people with two IDs on one flight, and as many same-name pairs with no shared flight."""
    profiles, legs = [], []
    for pair_index in range(2 * n_people):
        for passenger_id in (1000 + 2 * pair_index, 1001 + 2 * pair_index):
            flight = pair_index if pair_index < n_people else passenger_id
            profiles.append((passenger_id, "Ann", str(pair_index) * 4))
            legs.append(
                (passenger_id, 10_000 + flight, f"c{flight}", "zz", "2017-01-05")
            )
    return profiles, legs


def test_matches_duplicates_despite_many_aliases_or_lower_id_with_same_name(spark):
    profiles, legs = generate_duplicate_passengers(100)
    profiles += [(1, "Bea", letter * 5) for letter in "abcdefghi"] + [
        (2, "Bea", "aaaaa")
    ]
    legs += [(passenger_id, 1, "fr", "de", "2017-01-05") for passenger_id in (1, 2)]
    profiles += [(passenger_id, "Cy", "Long") for passenger_id in (3, 4, 5, 6)]
    legs += [(3, 2, "es", "de", "2017-01-05"), (4, 3, "it", "de", "2017-01-05")]
    legs += [(passenger_id, 2, "it", "de", "2017-01-05") for passenger_id in (5, 6)]
    identities = identity.resolve_identities(
        create_legs_df(spark, legs), create_table_df(spark, "passengers", profiles), 0.8
    )
    assert collect_sorted_rows(
        identities.where("passenger_id < 1000").select(
            "passenger_id", "person_id", "evidence"
        )
    ) == [
        (passenger_id, person_id, "same_flight,same_start")
        for passenger_id, person_id in [(1, 1), (2, 1), (5, 5), (6, 5)]
    ]


def test_high_degree_companion_has_reduced_but_nonzero_weight(spark):
    companions = {
        **dict.fromkeys(range(101), -1),
        200: -2,
        201: -2,
        **{passenger_id: -passenger_id for passenger_id in range(300, 500)},
    }
    seats = [
        (member, 10 * passenger_id + n)
        for passenger_id, companion_id in companions.items()
        for member in (passenger_id, companion_id)
        for n in range(3)
    ]
    profiles = create_table_df(
        spark,
        "passengers",
        [(0, "Al", "Ho"), (1, "Al", "Ho"), (200, "Bo", "Yi"), (201, "Bo", "Yi")],
    )
    matcher = identity.MatchCandidates(
        create_legs_df(spark, [(*seat, None, None, "2017-01-05") for seat in seats]),
        profiles,
    )
    companion_scores = dict(
        matcher.with_evidence(matcher.candidates(1))
        .select("member1", "common_companion")
        .collect()
    )
    assert 0.2 < companion_scores[0] < companion_scores[200] == 1


def test_identity_resolution_merges_passenger_split_across_two_ids(
    spark, medium_tables
):
    legs = read_legs(spark, medium_tables)
    passengers = read_table(spark, medium_tables, "passengers")
    sample_profiles = query_duckdb(
        medium_tables,
        """SELECT passenger_id, first_name, last_name FROM chosen_profiles JOIN seats USING (passenger_id)
           WHERE length(trim(first_name)) BETWEEN 3 AND 20 AND length(trim(last_name)) BETWEEN 3 AND 20
           GROUP BY ALL HAVING count(*) BETWEEN 8 AND 60 ORDER BY passenger_id LIMIT 120""",
    )
    split_profiles = sample_profiles[:60]
    unrelated_profiles = sample_profiles[60:]
    # Synthetic data: sixty passengers book their even-numbered flights under a second, misspelt profile,
    # and thirty pairs of unrelated passengers are each given a shared name.
    is_reassigned = F.col("passenger_id").isin([row[0] for row in split_profiles]) & (
        F.col("flight_id") % 2 == 0
    )
    legs = legs.withColumn(
        "passenger_id",
        F.when(is_reassigned, -F.col("passenger_id")).otherwise(F.col("passenger_id")),
    )
    aliases = [
        (-passenger_id, first_name.strip() + "x", last_name)
        for passenger_id, first_name, last_name in split_profiles
    ]
    same_name_profiles = [
        (left[0], *right[1:])
        for left, right in zip(unrelated_profiles[:30], unrelated_profiles[30:])
    ]
    identities = identity.resolve_identities(
        legs,
        passengers.union(
            create_table_df(spark, "passengers", aliases + same_name_profiles)
        ),
        0.8,
    )

    person_by_passenger = dict(identities.select("passenger_id", "person_id").collect())

    def compute_match_rate(pairs):
        return np.mean(
            [
                person_by_passenger.get(left, left)
                == person_by_passenger.get(right, right)
                for left, right in pairs
            ]
        )

    assert compute_match_rate([(row[0], -row[0]) for row in split_profiles]) >= 0.8
    assert (
        compute_match_rate(
            [
                (left[0], right[0])
                for left, right in zip(unrelated_profiles[:30], unrelated_profiles[30:])
            ]
        )
        <= 0.04
    )
