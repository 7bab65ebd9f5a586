SELECT flight_id, flight_day, from_country, to_country, count(*) AS n_legs,
       count(DISTINCT passenger_id) AS n_passengers,
       row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, flight_day, from_country, to_country) = 1 AS is_main
FROM legs_with_day
WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL AND from_country IS NOT NULL AND to_country IS NOT NULL
GROUP BY flight_id, flight_day, from_country, to_country
QUALIFY count(*) OVER (PARTITION BY flight_id) > 1
