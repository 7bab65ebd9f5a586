WITH RECURSIVE chains AS (
    SELECT passenger_id, watch_date AS reached_on, watch_date, 0 AS n_steps
    FROM watched_passengers
    WHERE passenger_id IS NOT NULL AND watch_date IS NOT NULL
    UNION
    SELECT other.passenger_id, own.flight_day, watch_date, n_steps + 1
    FROM chains
    JOIN dated_legs own
      ON own.passenger_id = chains.passenger_id AND own.flight_day > reached_on AND own.flight_day <= watch_date + 14
    JOIN dated_legs other ON other.flight_id = own.flight_id AND other.flight_day = own.flight_day
    WHERE other.passenger_id <> own.passenger_id AND n_steps < 3
)
SELECT passenger_id, reached_on, n_steps
FROM chains
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY reached_on, n_steps) = 1
