WITH stays AS (
    SELECT a.passenger_id, a.to_country AS country, (b.flight_day - a.flight_day)::INT AS n_days
    FROM travel_steps a JOIN travel_steps b
      ON b.passenger_id = a.passenger_id AND b.step_no = a.step_no + 1 AND b.from_country = a.to_country
)
SELECT country, count(*) AS n_stays, count(DISTINCT passenger_id) AS n_passengers, avg(n_days) AS mean_days,
       list(n_days ORDER BY n_days)[(count(*) + 1) // 2] AS median_days,
       list(n_days ORDER BY n_days)[(9 * count(*) + 9) // 10] AS p90_days, max(n_days) AS max_days
FROM stays
GROUP BY country
