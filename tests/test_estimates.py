"""Test that approximate results stay within their error bounds relative to the exact results."""

import pytest

from legwork.plans import estimates
from tests.support import query_duckdb, create_legs_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def test_approx_route_passengers_within_error_bounds(spark, medium_tables):
    [(n_unmatched, fraction_within_tolerance, all_within_max_error)] = query_duckdb(
        medium_tables,
        """
        WITH exact AS (
            SELECT from_country, to_country, period, count(*) AS n_legs, count(DISTINCT passenger_id) AS n
            FROM (SELECT *, unnest([strftime(flight_day, '%Y-%m'), strftime(flight_day, '%Y'), 'all']) AS period
                  FROM dated_legs)
            WHERE from_country IS NOT NULL AND to_country IS NOT NULL
            GROUP BY ALL
        )
        SELECT count(*) - count(n - approx_passengers),
               avg((abs(n - approx_passengers) <= greatest(0.05 * n, 2))::INT),
               bool_and(abs(n - approx_passengers) <= greatest(0.15 * n, 3))
        FROM exact FULL JOIN result USING (from_country, to_country, period, n_legs)
        """,
        result=estimates.approx_route_passengers(spark, medium_tables),
    )
    assert n_unmatched == 0
    assert fraction_within_tolerance >= 0.99
    assert all_within_max_error


def test_heavy_hitters_within_error_bounds(spark, medium_tables):
    violations = query_duckdb(
        medium_tables,
        """
        WITH exact AS (
            SELECT column_name, key_value, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total
            FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE flight_date)::VARCHAR FROM flight_legs)
                  ON COLUMNS(*) INTO NAME column_name VALUE key_value)
            GROUP BY column_name, key_value
        )
        SELECT *
        FROM exact FULL JOIN result USING (column_name, key_value)
        WHERE CASE WHEN approx_count IS NULL THEN n >= 0.01 * total
                   ELSE n IS NULL OR n < 0.005 * total OR abs(n - approx_count) > 0.005 * total OR n_values <> total END
        """,
        result=estimates.approx_heavy_keys(spark, medium_tables),
    )
    assert violations == []


def test_heavy_hitters_include_empty_strings_and_exclude_nulls(spark):
    legs_df = create_legs_df(
        spark, [(-(2**62), None, "", None, None)] * 3 + [(None, None, "é ", None, None)]
    )
    assert collect_sorted_rows(
        estimates.find_heavy_hitters(
            legs_df, ["passenger_id", "flight_id", "from_country"], 0.01
        )
    ) == [
        ("from_country", "", 4, 3),
        ("from_country", "é ", 4, 1),
        ("passenger_id", str(-(2**62)), 3, 3),
    ]


def test_approx_gap_percentiles_within_error_bounds(spark, medium_tables):
    violations = query_duckdb(
        medium_tables,
        """
        WITH gaps AS (
            SELECT date_trunc('month', flight_day)::DATE AS month_start,
                   flight_day - lag(flight_day) OVER (PARTITION BY passenger_id ORDER BY flight_day) AS gap
            FROM (SELECT DISTINCT passenger_id, flight_day FROM dated_legs)
            QUALIFY gap IS NOT NULL
        ), claims AS (
            SELECT *, unnest([0.5, 0.9, 0.99]) AS p, unnest([p50_days, p90_days, p99_days]) AS estimate FROM result
        )
        SELECT month_start, p
        FROM gaps FULL JOIN claims USING (month_start)
        GROUP BY month_start, p, n_gaps
        HAVING (count(gap) = n_gaps AND bool_or(gap = estimate) AND avg((gap < estimate)::INT) <= p + 0.005
                AND avg((gap <= estimate)::INT) >= p - 0.005) IS NOT TRUE
        """,
        result=estimates.approx_flight_gap_percentiles(spark, medium_tables),
    )
    assert violations == []


def test_approx_similar_travellers_precision_and_recall(spark, medium_tables):
    [(n_incorrect, recall, n_identical_missed)] = query_duckdb(
        medium_tables,
        """
        WITH own AS (
            SELECT passenger_id, count(*) AS n FROM seats GROUP BY ALL HAVING n > 3
        ), exact AS (
            SELECT a.passenger_id AS passenger1_id, other_id AS passenger2_id, n_together,
                   n_together / (a.n + b.n - n_together) AS true_jaccard
            FROM acquaintances JOIN own a USING (passenger_id) JOIN own b ON b.passenger_id = other_id
            WHERE a.passenger_id < other_id AND true_jaccard >= 0.6
        )
        SELECT count(jaccard) FILTER (jaccard IS DISTINCT FROM true_jaccard), count(jaccard) / count(true_jaccard),
               count(*) FILTER (true_jaccard = 1 AND jaccard IS NULL)
        FROM exact FULL JOIN result USING (passenger1_id, passenger2_id, n_together)
        """,
        result=estimates.approx_similar_travellers(spark, medium_tables),
    )
    assert n_incorrect == 0
    assert recall >= 0.99
    assert n_identical_missed == 0


def test_approx_people_met_within_error_bounds(spark, medium_tables):
    [(n_unmatched, fraction_within_tolerance, all_within_max_error)] = query_duckdb(
        medium_tables,
        """
        WITH exact AS (
            SELECT passenger_id, count(DISTINCT flight_id) AS n_flights, count(DISTINCT other_id) AS n
            FROM seats LEFT JOIN meetings USING (passenger_id, flight_id)
            GROUP BY ALL
        )
        SELECT count(*) - count(n - approx_people_met),
               avg((abs(n - approx_people_met) <= greatest(0.05 * n, 2))::INT),
               bool_and(abs(n - approx_people_met) <= greatest(0.2 * n, 5))
        FROM exact FULL JOIN result USING (passenger_id, n_flights)
        """,
        result=estimates.approx_people_met(spark, medium_tables),
    )
    assert n_unmatched == 0
    assert fraction_within_tolerance >= 0.99
    assert all_within_max_error
