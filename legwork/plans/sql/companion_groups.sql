WITH RECURSIVE labels (passenger_id, group_id) USING KEY (passenger_id) AS (
    SELECT DISTINCT passenger_id, passenger_id FROM companion_links
    UNION ALL
    SELECT other_id, min(offered.group_id)
    FROM labels offered JOIN companion_links USING (passenger_id)
    JOIN recurring.labels held ON held.passenger_id = other_id AND offered.group_id < held.group_id
    GROUP BY other_id
)
SELECT passenger_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
