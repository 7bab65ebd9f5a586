SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_updates,
       count(*) FILTER (change_kind = 'cancel') AS n_cancels, count(*) FILTER (delay > 3) AS n_late,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, CASE WHEN change_kind = 'put' THEN received_at::DATE - flight_day END AS delay FROM updates_with_day)
GROUP BY hour_start
