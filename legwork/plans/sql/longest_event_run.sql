WITH numbered AS (
    SELECT *, event_type IS DISTINCT FROM 'error' AS in_run,
           count(*) FILTER (event_type = 'error') OVER (
               PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST
           ) AS run_no
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), runs AS (
    SELECT user_id, count(DISTINCT event_type) FILTER (in_run) AS size, bool_or(in_run) AS has_events
    FROM numbered
    GROUP BY user_id, run_no
)
SELECT user_id, max(size) AS longest_run, count(*) FILTER (has_events) AS n_runs FROM runs GROUP BY user_id
