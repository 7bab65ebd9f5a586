SELECT file_name, line_no, reason, line_text FROM tested_passenger_lines WHERE reason IS NOT NULL
