SELECT passenger_id, step_no, flight_id, from_country, to_country, flight_day,
       (flight_day - lag(flight_day) OVER in_order)::INT AS days_since_previous,
       coalesce(lag(to_country) OVER in_order <> from_country, false) AS is_break
FROM travel_steps
WINDOW in_order AS (PARTITION BY passenger_id ORDER BY step_no)
