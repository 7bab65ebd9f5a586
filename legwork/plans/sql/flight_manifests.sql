SELECT flight_id, min(flight_day) AS flight_day, count(*) AS n_legs, count(DISTINCT passenger_id) AS n_passengers,
       list_sort(list_distinct(list(passenger_id))) AS passenger_ids
FROM legs_with_day
WHERE flight_id IS NOT NULL
GROUP BY flight_id
