SELECT request_id, computed_by, request_id <> computed_by AS reused, count(n_together) AS n_pairs,
       coalesce(sum(n_together), 0)::BIGINT AS total_together
FROM (
    SELECT request_id, min(request_id) OVER (PARTITION BY coalesce(more_than, 5), date_from, date_to) AS computed_by
    FROM pair_requests
) LEFT JOIN requested_pairs USING (request_id)
GROUP BY request_id, computed_by
