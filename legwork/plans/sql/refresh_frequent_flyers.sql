WITH counts AS (
    SELECT passenger_id, count(flight_id) FILTER (NOT is_merged) AS n_before,
           count(flight_id) FILTER (is_merged) AS n_after
    FROM (SELECT passenger_id, flight_id, false AS is_merged FROM flight_legs
          UNION ALL SELECT passenger_id, flight_id, true FROM merged_legs)
    WHERE passenger_id IS NOT NULL
    GROUP BY passenger_id
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_before DESC, passenger_id)::INT AS rank_before,
           row_number() OVER (ORDER BY n_after DESC, passenger_id)::INT AS rank_after
    FROM counts
)
SELECT passenger_id, n_before, n_after,
       CASE WHEN rank_before <= 100 AND n_before > 0 THEN rank_before END AS place_before,
       CASE WHEN rank_after <= 100 AND n_after > 0 THEN rank_after END AS place_after
FROM ranked
WHERE coalesce(place_before, place_after) IS NOT NULL
