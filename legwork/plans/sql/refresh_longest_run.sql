WITH merged AS (
    SELECT *, coalesce('uk' IN (from_country, to_country), false) AS is_home, try_cast(flight_date AS DATE) AS day
    FROM merged_legs
    WHERE passenger_id IS NOT NULL AND day IS NOT NULL
      AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND flight_date >= '0001'
), merged_sizes AS (
    SELECT passenger_id, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM (
        SELECT *, count(*) FILTER (is_home) OVER (
            PARTITION BY passenger_id
            ORDER BY day, flight_id NULLS FIRST, from_country NULLS FIRST, to_country NULLS FIRST
        ) AS run_no
        FROM merged
    ), unnest([from_country, to_country]) AS ends (country)
    GROUP BY passenger_id, run_no
)
SELECT *
FROM (SELECT passenger_id, max(size) AS run_before FROM run_sizes GROUP BY ALL)
FULL JOIN (SELECT passenger_id, max(size) AS run_after FROM merged_sizes GROUP BY ALL) USING (passenger_id)
WHERE run_before IS DISTINCT FROM run_after
