-- levenshtein() would count bytes, so one edit is stated directly: the names agree before and after some position.
WITH trimmed AS (
    SELECT DISTINCT passenger_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name
    FROM lowered_profiles
), namesakes AS (
    SELECT a.passenger_id, b.passenger_id AS other_id, a.first_name AS x, b.first_name AS y
    FROM trimmed a JOIN trimmed b USING (last_name)
    WHERE a.passenger_id < b.passenger_id AND last_name <> '' AND a.first_name <> '' AND b.first_name <> ''
), positions AS (
    SELECT *, unnest(range(length(x) + 1)) AS n_same FROM namesakes JOIN acquaintances USING (passenger_id, other_id)
)
SELECT passenger_id AS passenger1_id, other_id AS passenger2_id, min((x <> y)::INT) AS name_distance, n_together
FROM positions
WHERE left(x, n_same) = left(y, n_same)
  AND (substr(x, n_same + 2) IN (substr(y, n_same + 1), substr(y, n_same + 2))
       OR substr(x, n_same + 1) = substr(y, n_same + 2))
GROUP BY ALL
