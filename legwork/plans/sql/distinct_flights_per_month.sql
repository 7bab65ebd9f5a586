SELECT month(flight_day)::INT AS month, count(DISTINCT flight_id) AS n_flights
FROM legs_with_day
WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL
GROUP BY ALL
