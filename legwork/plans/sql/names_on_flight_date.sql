SELECT leg.passenger_id, flight_id, flight_day,
       CASE WHEN update_id IS NULL THEN stored.first_name WHEN change_kind = 'put' THEN changed.first_name END AS first_name,
       CASE WHEN update_id IS NULL THEN stored.last_name WHEN change_kind = 'put' THEN changed.last_name END AS last_name,
       update_id
FROM dated_legs leg
LEFT JOIN chosen_profiles stored ON stored.passenger_id = leg.passenger_id
LEFT JOIN (SELECT * FROM passenger_updates WHERE change_kind IN ('put', 'erase')) changed
  ON changed.passenger_id = leg.passenger_id AND changed_at < flight_day::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY leg.passenger_id, flight_id, flight_day ORDER BY changed_at DESC, update_id DESC
) = 1
