SELECT passenger1_id, passenger2_id, n_together FROM companion_pairs
