SELECT file_name, line_no, passenger_id, first_name, last_name FROM tested_passenger_lines WHERE reason IS NULL
