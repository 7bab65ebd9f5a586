SELECT passenger_id, (row_number() OVER (PARTITION BY passenger_id ORDER BY n_together DESC, other_id))::INT AS place,
       other_id AS companion_id, n_together
FROM acquaintances
QUALIFY place <= 3
