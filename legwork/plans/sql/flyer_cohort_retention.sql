WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT passenger_id, date_trunc('month', min(flight_day))::DATE AS cohort_month FROM dated_legs GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, flight_day)::INT AS months_since,
       count(DISTINCT passenger_id) AS n_active, cohort_size, count(DISTINCT passenger_id) / cohort_size AS active_share
FROM dated_legs JOIN cohorts USING (passenger_id)
GROUP BY cohort_month, months_since, cohort_size
