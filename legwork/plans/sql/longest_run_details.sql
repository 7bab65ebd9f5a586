WITH numbered AS (
    SELECT *, count(*) FILTER (is_home) OVER (PARTITION BY passenger_id ORDER BY step_no) AS run_no
    FROM (SELECT *, coalesce('uk' IN (from_country, to_country), false) AS is_home FROM travel_steps)
), runs AS (
    SELECT passenger_id, run_no, min(flight_day) AS first_day, max(flight_day) AS last_day, count(*) AS n_legs,
           flatten(list([from_country, to_country] ORDER BY step_no)) AS ends
    FROM numbered
    WHERE NOT is_home
    GROUP BY ALL
)
SELECT passenger_id, len(list_distinct(ends)) AS longest_run, first_day, last_day, n_legs,
       list_filter(ends, lambda country, nth: country IS NOT NULL AND list_position(ends, country) = nth) AS visited
FROM runs
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY longest_run DESC, run_no) = 1
