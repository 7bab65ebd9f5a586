WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY n_flights DESC, passenger_id))::INT AS place
    FROM (
        SELECT date_trunc('month', flight_day)::DATE AS month_start, passenger_id, count(*) AS n_flights
        FROM dated_legs
        GROUP BY ALL
    )
    QUALIFY place <= 100
)
SELECT this.month_start, this.place, this.passenger_id, this.n_flights, earlier.place AS previous_place
FROM placed this LEFT JOIN placed earlier
  ON earlier.passenger_id = this.passenger_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
