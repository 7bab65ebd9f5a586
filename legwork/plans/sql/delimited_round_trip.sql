SELECT passenger_id, coalesce(n, 0) AS n_flights, first_name, last_name
FROM passengers
LEFT JOIN (SELECT passenger_id, count(flight_id) AS n FROM flight_legs GROUP BY ALL) USING (passenger_id)
