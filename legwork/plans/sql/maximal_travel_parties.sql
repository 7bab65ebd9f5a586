WITH RECURSIVE pairs AS (
    SELECT passenger_id, other_id, list(flight_id) AS flights
    FROM meetings SEMI JOIN companion_links USING (passenger_id, other_id)
    GROUP BY ALL
), parties AS (
    SELECT [passenger_id, other_id] AS members, flights FROM pairs WHERE passenger_id < other_id
    UNION ALL
    SELECT list_append(members, other_id), list_intersect(parties.flights, pairs.flights)
    FROM parties JOIN pairs ON passenger_id = members[-1]
    WHERE other_id > passenger_id AND len(list_intersect(parties.flights, pairs.flights)) > 3
), contained AS (
    SELECT [member FOR member IN members IF member <> left_out] AS members
    FROM (SELECT members, unnest(members) AS left_out FROM parties)
)
SELECT array_to_string(members, ',') AS member_ids, len(members)::INT AS n_members, len(flights) AS n_together
FROM parties ANTI JOIN contained USING (members)
