WITH keyed AS (
    SELECT DISTINCT passenger_id,
           trim(regexp_replace(nfc_normalize(first_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS first_key,
           trim(regexp_replace(nfc_normalize(last_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS last_key
    FROM lowered_profiles
)
SELECT first_key, last_key, count(*) AS n_ids, list(passenger_id ORDER BY passenger_id) AS passenger_ids
FROM keyed
WHERE first_key <> '' AND last_key <> ''
GROUP BY ALL
HAVING count(*) > 1
