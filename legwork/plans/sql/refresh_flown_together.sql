WITH aboard AS (
    SELECT passenger_id, flight_id, false AS is_after FROM flight_legs
    UNION
    SELECT passenger_id, flight_id, true FROM merged_legs
), counts AS (
    SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
           count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
    FROM aboard a JOIN aboard b USING (flight_id, is_after)
    WHERE a.passenger_id < b.passenger_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN n_before <= 3 THEN 'new' WHEN n_after <= 3 THEN 'dropped' ELSE 'changed' END AS status
FROM counts
WHERE n_before <> n_after AND greatest(n_before, n_after) > 3
