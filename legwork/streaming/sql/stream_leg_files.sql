SELECT file_name, count(line_no) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       min(flight_date) FILTER (reason IS NULL) AS first_day, max(flight_date) FILTER (reason IS NULL) AS last_day
FROM (SELECT DISTINCT file_name FROM leg_file_lines) LEFT JOIN tested_leg_lines USING (file_name)
GROUP BY file_name
