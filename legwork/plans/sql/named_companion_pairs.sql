SELECT passenger1_id, passenger2_id, n_together, a.first_name AS first_name1, a.last_name AS last_name1,
       b.first_name AS first_name2, b.last_name AS last_name2,
       coalesce(a.last_name = b.last_name AND a.last_name <> '', false) AS same_last_name
FROM companion_pairs
LEFT JOIN chosen_profiles a ON a.passenger_id = passenger1_id
LEFT JOIN chosen_profiles b ON b.passenger_id = passenger2_id
