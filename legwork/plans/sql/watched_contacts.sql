SELECT watched.passenger_id AS watched_id, watch_date, other.passenger_id AS contact_id,
       count(DISTINCT own.flight_id) AS n_together, min(own.flight_day) AS first_together,
       max(own.flight_day) AS last_together
FROM watched_passengers watched
JOIN dated_legs own
  ON own.passenger_id = watched.passenger_id AND own.flight_day BETWEEN watch_date AND watch_date + 14
JOIN dated_legs other
  ON other.flight_id = own.flight_id AND other.flight_day = own.flight_day AND other.passenger_id <> own.passenger_id
GROUP BY ALL
