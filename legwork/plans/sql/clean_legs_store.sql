SELECT passenger_id, flight_id, from_country, to_country, flight_day FROM cleaned_legs
