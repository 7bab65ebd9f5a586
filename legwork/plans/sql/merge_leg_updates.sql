SELECT passenger_id, flight_id, from_country, to_country, flight_date, update_id FROM merged_legs
