WITH legs AS (
    SELECT passenger_id, flight_id, from_country, to_country, flight_date AS flight_day,
           coalesce('uk' IN (from_country, to_country), false) AS is_home
    FROM tested_leg_lines
    WHERE reason IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_home) OVER (
        PARTITION BY passenger_id ORDER BY flight_day, flight_id, from_country NULLS FIRST, to_country NULLS FIRST
    ) AS run_no
    FROM legs
), runs AS (
    SELECT passenger_id, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM numbered, unnest([from_country, to_country]) AS ends (country)
    GROUP BY passenger_id, run_no
), aboard AS (
    SELECT 'pairs' AS report, 3 AS more_than, passenger_id, flight_id FROM legs
    UNION
    SELECT 'range_pairs', 5, passenger_id, flight_id FROM legs WHERE flight_day BETWEEN '2017-01-01' AND '2017-02-01'
)
SELECT 'months' AS report, month(flight_day) AS id1, NULL::BIGINT AS id2, count(*) AS n,
       NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name
FROM legs
GROUP BY id1
UNION ALL
SELECT 'flyers', passenger_id, NULL, n, first_name, last_name
FROM (SELECT passenger_id, count(*) AS n FROM legs GROUP BY ALL ORDER BY n DESC, passenger_id LIMIT 100)
JOIN tested_passenger_lines USING (passenger_id)
WHERE reason IS NULL
UNION ALL
SELECT 'runs', passenger_id, NULL, max(size), NULL, NULL FROM runs GROUP BY passenger_id
UNION ALL
SELECT report, a.passenger_id, b.passenger_id, count(*), NULL, NULL
FROM aboard a JOIN aboard b USING (report, more_than, flight_id)
WHERE a.passenger_id < b.passenger_id
GROUP BY report, more_than, a.passenger_id, b.passenger_id
HAVING count(*) > more_than
