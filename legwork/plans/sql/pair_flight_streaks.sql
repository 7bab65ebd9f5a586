WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY day, flight_id) AS step
    FROM (SELECT DISTINCT passenger_id, flight_id, min(flight_day) OVER (PARTITION BY flight_id) AS day FROM dated_legs)
), shared AS (
    SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, flight_id, a.step AS step1,
           b.step AS step2, row_number() OVER (PARTITION BY a.passenger_id, b.passenger_id ORDER BY a.step) AS nth
    FROM listed a JOIN listed b USING (flight_id)
    WHERE a.passenger_id < b.passenger_id
)
SELECT passenger1_id, passenger2_id, count(*) AS streak_length, arg_min(flight_id, nth) AS first_flight_id,
       arg_max(flight_id, nth) AS last_flight_id
FROM shared
GROUP BY passenger1_id, passenger2_id, step1 - nth, step2 - nth
HAVING count(*) > 3
QUALIFY row_number() OVER (PARTITION BY passenger1_id, passenger2_id ORDER BY count(*) DESC, min(nth)) = 1
