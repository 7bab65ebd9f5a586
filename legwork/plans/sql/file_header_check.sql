WITH files AS (
    SELECT file_kind, file_name, coalesce(first(headings), []) AS found, count(*) - 1 AS n_lines,
           CASE file_kind WHEN 'legs' THEN ['passengerId', 'flightId', 'from', 'to', 'date']
                          ELSE ['passengerId', 'firstName', 'lastName'] END AS required
    FROM split_lines
    GROUP BY file_kind, file_name
)
SELECT file_kind, file_name,
       [heading FOR heading IN required IF NOT list_contains(found, heading)] AS missing_columns,
       [heading FOR heading IN found IF heading <> '' AND NOT list_contains(required, heading)] AS extra_columns,
       list_has_all(found, required) AS accepted, n_lines
FROM files
