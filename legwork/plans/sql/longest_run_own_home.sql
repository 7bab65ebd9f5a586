WITH homes AS (
    SELECT passenger_id, arg_min(from_country, step_no) AS home_country
    FROM travel_steps
    WHERE from_country IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (is_home) OVER (PARTITION BY passenger_id ORDER BY step_no) AS run_no
    FROM (
        SELECT *, coalesce(home_country IN (from_country, to_country), false) AS is_home
        FROM travel_steps JOIN homes USING (passenger_id)
    )
), runs AS (
    SELECT passenger_id, home_country, run_no, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM numbered, unnest([from_country, to_country]) AS ends (country)
    GROUP BY ALL
)
SELECT passenger_id, home_country, max(size) AS longest_run FROM runs GROUP BY ALL
