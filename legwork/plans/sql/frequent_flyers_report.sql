SELECT passenger_id, n_flights, first_name, last_name
FROM (
    SELECT passenger_id, count(flight_id) AS n_flights
    FROM flight_legs
    WHERE passenger_id IS NOT NULL
    GROUP BY passenger_id
    ORDER BY n_flights DESC, passenger_id
    LIMIT 100
) JOIN passengers USING (passenger_id)
