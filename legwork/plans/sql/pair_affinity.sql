WITH own AS (SELECT passenger_id, count(*) AS n FROM seats GROUP BY ALL)
SELECT passenger1_id, passenger2_id, n_together, a.n AS n_flights1, b.n AS n_flights2,
       n_together / (a.n + b.n - n_together) AS jaccard,
       n_together * (SELECT count(DISTINCT flight_id) FROM seats) / (a.n * b.n) AS lift
FROM companion_pairs JOIN own a ON a.passenger_id = passenger1_id JOIN own b ON b.passenger_id = passenger2_id
