SELECT passenger_id, max(size) AS longest_run, arg_max(size, run_no) AS current_run FROM run_sizes GROUP BY passenger_id
