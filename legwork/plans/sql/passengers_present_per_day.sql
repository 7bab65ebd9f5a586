WITH stays AS (
    SELECT to_country, flight_day, lead(flight_day) OVER (PARTITION BY passenger_id ORDER BY step_no) AS next_day
    FROM travel_steps
), calendar AS (
    SELECT country_code, unnest(generate_series(DATE '2016-07-01', DATE '2018-06-30', INTERVAL 1 DAY))::DATE AS calendar_day
    FROM countries
)
SELECT country_code, calendar_day, count(flight_day) AS n_present
FROM calendar LEFT JOIN stays
  ON to_country = country_code AND flight_day <= calendar_day AND calendar_day < coalesce(next_day, DATE '9999-12-31')
GROUP BY ALL
