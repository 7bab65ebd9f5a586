WITH numbered AS (
    SELECT *, count(*) FILTER (is_home) OVER (PARTITION BY passenger_id ORDER BY step_no) AS run_no
    FROM (SELECT *, coalesce('uk' IN (from_country, to_country), false) AS is_home FROM travel_steps)
), runs AS (
    SELECT passenger_id, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM numbered, unnest([from_country, to_country]) AS ends (country)
    GROUP BY passenger_id, run_no
), aboard AS (
    SELECT 'pairs' AS report, 3 AS more_than, passenger_id, flight_id FROM dated_legs
    UNION
    SELECT 'range_pairs', 5, passenger_id, flight_id
    FROM dated_legs
    WHERE flight_day BETWEEN '2017-01-01' AND '2017-02-01'
), report_rows AS (
    SELECT 'months' AS report, count(*) AS n FROM dated_legs GROUP BY month(flight_day)
    UNION ALL
    SELECT 'flyers', n
    FROM (SELECT passenger_id, count(*) AS n FROM dated_legs GROUP BY ALL ORDER BY n DESC, passenger_id LIMIT 100)
    JOIN passengers USING (passenger_id)
    UNION ALL
    SELECT 'runs', max(size) FROM runs GROUP BY passenger_id
    UNION ALL
    SELECT report, count(*)
    FROM aboard a JOIN aboard b USING (report, more_than, flight_id)
    WHERE a.passenger_id < b.passenger_id
    GROUP BY report, more_than, a.passenger_id, b.passenger_id
    HAVING count(*) > more_than
)
SELECT report, report IN ('months', 'flyers') AS reused, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS total
FROM unnest(['months', 'flyers', 'runs', 'pairs', 'range_pairs']) AS reports (report)
LEFT JOIN report_rows USING (report)
GROUP BY report
