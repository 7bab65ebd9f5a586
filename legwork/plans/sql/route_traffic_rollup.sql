SELECT month_start, detail, from_place, to_place, count(*) AS n_legs, count(DISTINCT flight_id) AS n_flights,
       count(DISTINCT passenger_id) AS n_passengers
FROM (
    SELECT passenger_id, flight_id, date_trunc('month', flight_day)::DATE AS month_start,
           unnest(['route', 'area', 'all']) AS detail,
           unnest([coalesce(a.country_code, '?'), coalesce(a.area_name, '?'), '*']) AS from_place,
           unnest([coalesce(b.country_code, '?'), coalesce(b.area_name, '?'), '*']) AS to_place
    FROM legs_with_day
    LEFT JOIN countries a ON a.country_code = from_country
    LEFT JOIN countries b ON b.country_code = to_country
    WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL
)
GROUP BY ALL
