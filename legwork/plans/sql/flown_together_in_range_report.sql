WITH aboard AS (
    SELECT DISTINCT passenger_id, flight_id, min(flight_day) OVER (PARTITION BY flight_id) AS day
    FROM dated_legs
    WHERE flight_day BETWEEN '2017-01-01' AND '2017-02-01'
)
SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, count(*) AS n_together,
       min(a.day) AS first_together, max(a.day) AS last_together
FROM aboard a JOIN aboard b USING (flight_id)
WHERE a.passenger_id < b.passenger_id
GROUP BY ALL
HAVING count(*) > 5
