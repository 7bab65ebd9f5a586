SELECT grain, bucket, count(*) AS n_legs, count(DISTINCT flight_id) AS n_flights,
       count(DISTINCT passenger_id) AS n_passengers
FROM (
    SELECT passenger_id, flight_id,
           unnest(['year', 'quarter', 'year_month', 'week', 'day', 'day_of_month', 'weekday']) AS grain,
           unnest([
               strftime(flight_day, '%Y'), strftime(flight_day, '%Y-Q') || quarter(flight_day),
               strftime(flight_day, '%Y-%m'), strftime(date_trunc('week', flight_day), '%Y-%m-%d'),
               strftime(flight_day, '%Y-%m-%d'), strftime(flight_day, '%d'), isodow(flight_day)::VARCHAR
           ]) AS bucket
    FROM legs_with_day
    WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL
)
GROUP BY grain, bucket
