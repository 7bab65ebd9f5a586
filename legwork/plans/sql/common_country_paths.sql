SELECT a.from_country AS country1, a.to_country AS country2, b.to_country AS country3, c.to_country AS country4,
       count(DISTINCT a.passenger_id) AS n_passengers, count(*) AS n_times
FROM travel_steps a
JOIN travel_steps b ON b.passenger_id = a.passenger_id AND b.step_no = a.step_no + 1 AND b.from_country = a.to_country
JOIN travel_steps c ON c.passenger_id = b.passenger_id AND c.step_no = b.step_no + 1 AND c.from_country = b.to_country
WHERE a.from_country IS NOT NULL AND c.to_country IS NOT NULL
GROUP BY ALL
HAVING n_passengers > 3
