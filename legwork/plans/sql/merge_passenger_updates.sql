WITH deciding AS (
    SELECT *
    FROM passenger_updates
    WHERE passenger_id IS NOT NULL AND change_kind IN ('put', 'erase')
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT passenger_id, first_name, last_name, update_id FROM deciding WHERE change_kind = 'put'
UNION ALL
SELECT passenger_id, first_name, last_name, NULL FROM chosen_profiles ANTI JOIN deciding USING (passenger_id)
