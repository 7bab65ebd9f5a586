-- Terms that several statements use. Each may build on those above it.

-- Legs with their day, which is null unless the date is a real day written yyyy-M-d.
legs_with_day AS (
    SELECT *, CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND flight_date >= '0001'
                   THEN try_cast(flight_date AS DATE) END AS flight_day
    FROM flight_legs
),

dated_legs AS (
    SELECT passenger_id, flight_id, from_country, to_country, flight_day
    FROM legs_with_day
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND flight_day IS NOT NULL
),

-- Distinct legs numbered in travel order.
travel_steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY passenger_id ORDER BY flight_day, flight_id, from_country NULLS FIRST, to_country NULLS FIRST
    ) AS step_no
    FROM (SELECT DISTINCT * FROM dated_legs)
),

-- The size of each run away from home. A home leg that no run follows has size 0.
run_sizes AS (
    SELECT passenger_id, run_no, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM (
        SELECT *, count(*) FILTER (is_home) OVER (
            PARTITION BY passenger_id
            ORDER BY flight_day, flight_id NULLS FIRST, from_country NULLS FIRST, to_country NULLS FIRST
        ) AS run_no
        FROM (SELECT *, coalesce('uk' IN (from_country, to_country), false) AS is_home FROM legs_with_day)
        WHERE passenger_id IS NOT NULL AND flight_day IS NOT NULL
    ), unnest([from_country, to_country]) AS ends (country)
    GROUP BY passenger_id, run_no
),

seats AS (
    SELECT DISTINCT passenger_id, flight_id FROM flight_legs WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
),

-- Every two passengers on a flight, both ways.
meetings AS (
    SELECT a.passenger_id, b.passenger_id AS other_id, flight_id
    FROM seats a JOIN seats b USING (flight_id)
    WHERE a.passenger_id <> b.passenger_id
),

acquaintances AS (
    SELECT passenger_id, other_id, count(*) AS n_together FROM meetings GROUP BY ALL
),

companion_links AS (
    SELECT * FROM acquaintances WHERE n_together > 3
),

companion_pairs AS (
    SELECT passenger_id AS passenger1_id, other_id AS passenger2_id, n_together
    FROM companion_links
    WHERE passenger_id < other_id
),

chosen_profiles AS (
    SELECT passenger_id, first_name, last_name
    FROM passengers
    WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY last_name NULLS LAST, first_name NULLS LAST) = 1
),

-- Names in lower case by Unicode's default rules. lower() lacks those for the dotted I and the final sigma.
lowered_profiles AS (
    SELECT passenger_id, parts[1] AS first_name, parts[2] AS last_name
    FROM (
        SELECT passenger_id, [
            lower(regexp_replace(replace(part, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g'))
            FOR part IN [first_name, last_name]
        ] AS parts
        FROM passengers
        WHERE passenger_id IS NOT NULL
    )
),

cleaned_legs AS (
    WITH tidy AS (
        SELECT passenger_id, flight_id, a.country_code AS origin, b.country_code AS destination, flight_day AS day
        FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals FROM legs_with_day)
        LEFT JOIN countries a ON a.country_code = translate(trim(from_country, ' '), capitals, lower(capitals))
        LEFT JOIN countries b ON b.country_code = translate(trim(to_country, ' '), capitals, lower(capitals))
        WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    ), counted AS (
        SELECT *, count(origin) OVER (PARTITION BY flight_id, origin) AS n_origin,
               count(destination) OVER (PARTITION BY flight_id, destination) AS n_destination,
               count(day) OVER (PARTITION BY flight_id, day) AS n_day
        FROM tidy
    )
    SELECT DISTINCT passenger_id, flight_id,
           coalesce(origin, first(origin) OVER (flight ORDER BY n_origin DESC, origin)) AS from_country,
           coalesce(destination, first(destination) OVER (flight ORDER BY n_destination DESC, destination)) AS to_country,
           coalesce(day, first(day) OVER (flight ORDER BY n_day DESC, day)) AS flight_day
    FROM counted
    WINDOW flight AS (PARTITION BY flight_id)
    QUALIFY flight_day IS NOT NULL
),

requested_pairs AS (
    WITH aboard AS (
        SELECT DISTINCT request_id, coalesce(more_than, 5) AS more_than, passenger_id, flight_id,
               min(flight_day) OVER (PARTITION BY request_id, flight_id) AS day
        FROM pair_requests JOIN dated_legs
          ON coalesce(flight_day >= date_from, true) AND coalesce(flight_day <= date_to, true)
    )
    SELECT request_id, a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id, count(*) AS n_together,
           min(a.day) AS first_together, max(a.day) AS last_together
    FROM aboard a JOIN aboard b USING (request_id, flight_id)
    WHERE a.passenger_id < b.passenger_id
    GROUP BY 1, 2, 3
    HAVING count(*) > min(a.more_than)
),

updates_with_day AS (
    SELECT *, CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND flight_date >= '0001'
                   THEN try_cast(flight_date AS DATE) END AS flight_day
    FROM (SELECT DISTINCT * FROM leg_updates)
),

deciding_updates AS (
    SELECT *
    FROM leg_updates
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND change_kind IN ('put', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY passenger_id, flight_id ORDER BY received_at DESC, update_id DESC) = 1
),

merged_legs AS (
    SELECT passenger_id, flight_id, from_country, to_country, flight_date, update_id
    FROM deciding_updates
    WHERE change_kind = 'put'
    UNION ALL
    SELECT passenger_id, flight_id, from_country, to_country, flight_date, NULL
    FROM flight_legs ANTI JOIN deciding_updates USING (passenger_id, flight_id)
),

-- The lines of all files with their unquoted fields, which are null if the quoting is broken.
split_lines AS (
    SELECT *, first(fields) OVER in_file AS headings, row_number() OVER in_file = 1 AS is_header
    FROM (
        SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE coalesce(field, '') END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
        FROM (SELECT 'legs' AS file_kind, * FROM leg_file_lines
              UNION ALL SELECT 'passengers', * FROM passenger_file_lines)
    )
    WINDOW in_file AS (PARTITION BY file_kind, file_name ORDER BY line_no)
),

tested_leg_lines AS (
    SELECT file_name, line_no, line_text,
           try_cast(passenger AS BIGINT) AS passenger_id, try_cast(flight AS BIGINT) AS flight_id,
           nullif(fields[list_position(headings, 'from')], '') AS from_country,
           nullif(fields[list_position(headings, 'to')], '') AS to_country,
           try_cast(day AS DATE) AS flight_date,
           CASE WHEN NOT list_has_all(coalesce(headings, []), ['passengerId', 'flightId', 'from', 'to', 'date'])
                THEN 'missing_column'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) <> len(headings) THEN 'field_count'
                WHEN NOT regexp_full_match(passenger, '[0-9]{1,18}') THEN 'bad_passenger_id'
                WHEN NOT regexp_full_match(flight, '[0-9]{1,18}') THEN 'bad_flight_id'
                WHEN NOT regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') OR day < '0001'
                     OR try_cast(day AS DATE) IS NULL THEN 'bad_date' END AS reason
    FROM (
        SELECT *, fields[list_position(headings, 'passengerId')] AS passenger,
               fields[list_position(headings, 'flightId')] AS flight, fields[list_position(headings, 'date')] AS day
        FROM split_lines
        WHERE file_kind = 'legs' AND NOT is_header
    )
),

tested_passenger_lines AS (
    SELECT file_name, line_no, line_text, try_cast(passenger AS BIGINT) AS passenger_id,
           nullif(fields[list_position(headings, 'firstName')], '') AS first_name,
           nullif(fields[list_position(headings, 'lastName')], '') AS last_name,
           CASE WHEN NOT list_has_all(coalesce(headings, []), ['passengerId', 'firstName', 'lastName'])
                THEN 'missing_column'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) <> len(headings) THEN 'field_count'
                WHEN NOT regexp_full_match(passenger, '[0-9]{1,18}') THEN 'bad_passenger_id' END AS reason
    FROM (
        SELECT *, fields[list_position(headings, 'passengerId')] AS passenger
        FROM split_lines
        WHERE file_kind = 'passengers' AND NOT is_header
    )
)
