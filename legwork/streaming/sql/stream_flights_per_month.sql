SELECT date_trunc('month', flight_day)::DATE AS month_start, count(*) AS n_legs, count(DISTINCT flight_id) AS n_flights
FROM legs_with_day
WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL
GROUP BY month_start
