WITH RECURSIVE reached (passenger_id, hops, nearest_watched_id) USING KEY (passenger_id) AS (
    SELECT DISTINCT passenger_id, 0, passenger_id FROM watched_passengers WHERE passenger_id IS NOT NULL
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_watched_id)
    FROM reached JOIN companion_links USING (passenger_id)
    WHERE other_id NOT IN (SELECT passenger_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT passenger_id, hops, nearest_watched_id FROM reached
