WITH through AS (
    SELECT a.other_id AS passenger_id, b.other_id, count(*) AS n_common
    FROM companion_links a JOIN companion_links b USING (passenger_id)
    WHERE a.other_id < b.other_id
    GROUP BY a.other_id, b.other_id
    HAVING count(*) >= 2
)
SELECT passenger_id AS passenger1_id, other_id AS passenger2_id, n_common, coalesce(n_together, 0) AS n_together
FROM through LEFT JOIN acquaintances USING (passenger_id, other_id)
WHERE coalesce(n_together, 0) <= 3
