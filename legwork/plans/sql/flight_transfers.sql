SELECT a.flight_id AS arriving_flight_id, b.flight_id AS departing_flight_id, a.to_country AS country,
       count(DISTINCT a.passenger_id) AS n_passengers,
       count(DISTINCT a.passenger_id) FILTER (a.flight_day = b.flight_day) AS n_same_day
FROM travel_steps a
JOIN travel_steps b ON b.passenger_id = a.passenger_id AND b.step_no = a.step_no + 1 AND b.from_country = a.to_country
WHERE a.flight_id <> b.flight_id AND b.flight_day - a.flight_day <= 1
GROUP BY 1, 2, 3
