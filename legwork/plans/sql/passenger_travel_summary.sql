WITH everyone AS (
    SELECT passenger_id, bool_or(has_profile) AS has_profile
    FROM (SELECT passenger_id, true AS has_profile FROM passengers UNION SELECT passenger_id, false FROM flight_legs)
    WHERE passenger_id IS NOT NULL
    GROUP BY passenger_id
), ends AS (
    SELECT *, unnest([from_country, to_country]) AS country
    FROM (
        SELECT *, count(*) FILTER (is_home) OVER (PARTITION BY passenger_id ORDER BY step_no) AS run_no
        FROM (SELECT *, coalesce('uk' IN (from_country, to_country), false) AS is_home FROM travel_steps)
    )
), totals AS (
    SELECT passenger_id, has_profile, count(DISTINCT flight_id) AS n_flights, min(flight_day) AS first_day,
           max(flight_day) AS last_day, count(DISTINCT country) AS n_countries
    FROM everyone LEFT JOIN ends USING (passenger_id)
    GROUP BY ALL
), runs AS (
    SELECT passenger_id, run_no, count(DISTINCT country) AS size FROM ends WHERE NOT is_home GROUP BY ALL
), partners AS (
    SELECT a.passenger_id
    FROM travel_steps a JOIN travel_steps b USING (flight_id)
    WHERE a.passenger_id <> b.passenger_id
    GROUP BY a.passenger_id, b.passenger_id
    HAVING count(DISTINCT flight_id) > 3
)
SELECT *, coalesce((SELECT max(size) FROM runs WHERE runs.passenger_id = totals.passenger_id), 0) AS longest_run,
       (SELECT count(*) FROM partners WHERE partners.passenger_id = totals.passenger_id) AS n_companions
FROM totals
