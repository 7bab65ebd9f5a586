WITH expected (table_name, column_names) AS (
    VALUES ('flight_legs', ['passenger_id', 'flight_id', 'from_country', 'to_country', 'flight_date']),
           ('passengers', ['passenger_id', 'first_name', 'last_name'])
), table_rows (table_name, texts) AS (
    SELECT 'flight_legs', [passenger_id::VARCHAR, flight_id::VARCHAR, from_country, to_country, flight_date]
    FROM flight_legs
    UNION ALL
    SELECT 'passengers', [passenger_id::VARCHAR, first_name, last_name] FROM passengers
), cells AS (
    SELECT table_name, unnest(column_names) AS column_name, unnest(texts) AS cell, texts
    FROM expected LEFT JOIN table_rows USING (table_name)
)
SELECT table_name, column_name, CASE WHEN ends_with(column_name, '_id') THEN 'bigint' ELSE 'string' END AS data_type,
       count(texts) AS n_rows, count(texts) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
       (max(length(cell)) FILTER (NOT ends_with(column_name, '_id')))::INT AS max_length
FROM cells
GROUP BY table_name, column_name
