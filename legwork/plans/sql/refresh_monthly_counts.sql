SELECT date_trunc('month', try_cast(flight_date AS DATE))::DATE AS month_start,
       count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM (
    SELECT flight_id, flight_date, false AS is_after FROM flight_legs
    UNION ALL
    SELECT flight_id, flight_date, true FROM merged_legs
)
WHERE flight_id IS NOT NULL AND regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND flight_date >= '0001' AND try_cast(flight_date AS DATE) IS NOT NULL
GROUP BY month_start
