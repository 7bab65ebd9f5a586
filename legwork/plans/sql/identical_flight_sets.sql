SELECT passenger_id, min(passenger_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       len(flights) AS n_flights
FROM (SELECT passenger_id, list(flight_id ORDER BY flight_id) AS flights FROM seats GROUP BY ALL)
WHERE len(flights) >= 2
WINDOW alike AS (PARTITION BY flights)
QUALIFY group_size >= 2
