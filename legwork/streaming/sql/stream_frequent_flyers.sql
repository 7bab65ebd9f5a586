SELECT passenger_id, place, n_flights, first_name, last_name
FROM (
    SELECT passenger_id, (row_number() OVER (ORDER BY count(*) DESC, passenger_id))::INT AS place, count(*) AS n_flights
    FROM flight_legs
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    GROUP BY passenger_id
) JOIN chosen_profiles USING (passenger_id)
WHERE place <= 100
