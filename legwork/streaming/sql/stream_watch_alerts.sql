WITH puts AS (SELECT * FROM updates_with_day WHERE change_kind = 'put' AND flight_day IS NOT NULL)
SELECT DISTINCT own.flight_id, own.passenger_id AS watched_id, other.passenger_id AS contact_id
FROM puts own
JOIN watched_passengers watched ON watched.passenger_id = own.passenger_id AND watch_date <= own.flight_day
JOIN puts other ON other.flight_id = own.flight_id AND other.passenger_id <> own.passenger_id
