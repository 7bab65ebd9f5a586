WITH numbered AS (
    SELECT *, count(*) FILTER (from_country = 'uk') OVER (PARTITION BY passenger_id ORDER BY step_no) AS trip_no
    FROM travel_steps
), on_trip AS (
    SELECT *
    FROM numbered
    WHERE trip_no > 0
    QUALIFY coalesce(step_no <= min(step_no) FILTER (to_country = 'uk') OVER (PARTITION BY passenger_id, trip_no), true)
)
SELECT passenger_id, trip_no, min(flight_day) AS left_on, min(flight_day) FILTER (to_country = 'uk') AS returned_on,
       count(DISTINCT step_no) AS n_legs, count(DISTINCT country) FILTER (country <> 'uk') AS n_countries
FROM on_trip, unnest([from_country, to_country]) AS ends (country)
GROUP BY passenger_id, trip_no
