WITH shared AS (SELECT * FROM meetings SEMI JOIN companion_links USING (passenger_id, other_id))
SELECT passenger_id AS passenger1_id, a.other_id AS passenger2_id, b.other_id AS passenger3_id, count(*) AS n_together
FROM shared a JOIN shared b USING (passenger_id, flight_id)
WHERE passenger_id < a.other_id AND a.other_id < b.other_id
GROUP BY ALL
HAVING count(*) > 3
