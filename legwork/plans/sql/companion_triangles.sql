WITH triangles AS (
    SELECT unnest([a.passenger1_id, b.passenger1_id, b.passenger2_id]) AS passenger_id
    FROM companion_pairs a
    JOIN companion_pairs b ON b.passenger1_id = a.passenger2_id
    JOIN companion_pairs c ON c.passenger1_id = a.passenger1_id AND c.passenger2_id = b.passenger2_id
), counts AS (
    SELECT passenger_id, n_companions, coalesce(n, 0) AS n_triangles
    FROM (SELECT passenger_id, count(*) AS n_companions FROM companion_links GROUP BY ALL)
    LEFT JOIN (SELECT passenger_id, count(*) AS n FROM triangles GROUP BY ALL) USING (passenger_id)
)
SELECT *, CASE WHEN n_companions > 1 THEN n_triangles / (n_companions * (n_companions - 1) / 2) ELSE 0 END AS clustering
FROM counts
