SELECT passenger_id, flight_id, from_country, to_country, flight_date, update_id, received_at
FROM deciding_updates
WHERE change_kind = 'put'
