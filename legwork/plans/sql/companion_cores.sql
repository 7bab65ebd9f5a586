-- Peeling: at level k, everyone with at most k companions left is removed, and k rises when nobody is.
WITH RECURSIVE remaining AS (
    SELECT passenger_id, other_id, 0::BIGINT AS k FROM companion_links
    UNION ALL
    SELECT passenger_id, other_id, CASE WHEN lowest > k THEN lowest ELSE k END
    FROM (
        SELECT *, min(weaker_end) OVER () AS lowest
        FROM (
            SELECT *, least(count(*) OVER (PARTITION BY passenger_id), count(*) OVER (PARTITION BY other_id)) AS weaker_end
            FROM remaining
        )
    )
    WHERE weaker_end > k
)
SELECT passenger_id, count(DISTINCT other_id) AS n_companions, max(k)::INT AS core_number FROM remaining GROUP BY ALL
