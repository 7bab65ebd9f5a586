SELECT request_id, passenger1_id, passenger2_id, n_together, first_together, last_together FROM requested_pairs
