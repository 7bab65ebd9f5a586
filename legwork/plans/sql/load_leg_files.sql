SELECT file_name, line_no, passenger_id, flight_id, from_country, to_country, flight_date
FROM tested_leg_lines
WHERE reason IS NULL
