WITH aboard AS (
    SELECT DISTINCT passenger_id, flight_id, min(flight_day) OVER (PARTITION BY flight_id) AS day FROM dated_legs
), shared AS (
    SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, flight_id, a.day
    FROM aboard a JOIN aboard b USING (flight_id)
    WHERE a.passenger_id < b.passenger_id
), windows AS (
    SELECT passenger1_id, passenger2_id, count(DISTINCT later.flight_id) AS n_together, opening.day AS window_start,
           max(later.day) AS last_together
    FROM shared opening JOIN shared later USING (passenger1_id, passenger2_id)
    WHERE later.day BETWEEN opening.day AND opening.day + 31
    GROUP BY ALL
)
SELECT *
FROM windows
WHERE n_together > 5
QUALIFY row_number() OVER (PARTITION BY passenger1_id, passenger2_id ORDER BY n_together DESC, window_start) = 1
