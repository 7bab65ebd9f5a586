SELECT passenger_id, max(size) AS longest_run FROM run_sizes GROUP BY passenger_id
