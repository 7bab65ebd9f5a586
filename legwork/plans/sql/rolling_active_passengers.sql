SELECT calendar_day, count(*) FILTER (flight_day = calendar_day) AS n_legs,
       count(*) FILTER (flight_day >= calendar_day - 6) / 7 AS avg_legs_7d,
       count(DISTINCT passenger_id) FILTER (flight_day = calendar_day) AS n_passengers,
       count(DISTINCT passenger_id) AS n_passengers_30d
FROM (SELECT unnest(generate_series(DATE '2016-07-01', DATE '2018-06-30', INTERVAL 1 DAY))::DATE AS calendar_day)
LEFT JOIN dated_legs ON flight_day BETWEEN calendar_day - 29 AND calendar_day
GROUP BY calendar_day
