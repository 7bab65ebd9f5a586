WITH totals AS (
    SELECT count(*) AS n_rows, count(*) - count(passenger_id) AS null_passenger,
           count(*) - count(flight_id) AS null_flight, count(*) - count(flight_day) AS bad_date,
           count(*) - count(a.country_code) AS unknown_from, count(*) - count(b.country_code) AS unknown_to,
           count(*) FILTER (from_country = to_country) AS same_country,
           count(passenger_id) - count(known_id) AS no_profile,
           count(*) - count(DISTINCT (passenger_id, flight_id, from_country, to_country, flight_date)) AS repeated_row
    FROM legs_with_day
    LEFT JOIN countries a ON a.country_code = from_country
    LEFT JOIN countries b ON b.country_code = to_country
    LEFT JOIN (SELECT DISTINCT passenger_id AS known_id FROM passengers) ON known_id = passenger_id
)
SELECT rule_name, n_failed, n_rows FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE n_rows) INTO NAME rule_name VALUE n_failed)
