WITH RECURSIVE shares AS (
    SELECT *, n_together / sum(n_together) OVER (PARTITION BY passenger_id) AS share FROM companion_links
), scores AS (
    SELECT passenger_id, count(*) AS n_companions, 1::DOUBLE AS score, 0 AS pass_no FROM shares GROUP BY passenger_id
    UNION ALL
    SELECT other_id, count(*), 0.15 + 0.85 * sum(score * share), pass_no + 1
    FROM scores JOIN shares USING (passenger_id)
    WHERE pass_no < 20
    GROUP BY other_id, pass_no
)
SELECT passenger_id, n_companions, score FROM scores WHERE pass_no = 20
