WITH flyers AS (
    SELECT passenger_id, (row_number() OVER (ORDER BY count(*) DESC, passenger_id))::INT AS place,
           count(*) AS n_legs, count(DISTINCT flight_id) AS n_flights
    FROM flight_legs
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    GROUP BY passenger_id
    QUALIFY place <= 100
)
SELECT passenger_id, place, n_legs, n_flights, count(DISTINCT other_id) AS n_people_met,
       count(DISTINCT other_id) FILTER (n_together > 3) AS n_companions,
       count(DISTINCT flight_id) FILTER (n_together > 3) AS n_accompanied
FROM flyers LEFT JOIN meetings USING (passenger_id) LEFT JOIN companion_links USING (passenger_id, other_id)
GROUP BY ALL
