WITH aboard AS (
    SELECT DISTINCT passenger_id, flight_id, flight_day >= '2017-07-01' AS is_second
    FROM dated_legs
    WHERE flight_day BETWEEN '2016-07-01' AND '2018-06-30'
), counts AS (
    SELECT a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
           count(*) FILTER (NOT is_second) AS n_first, count(*) FILTER (is_second) AS n_second
    FROM aboard a JOIN aboard b USING (flight_id, is_second)
    WHERE a.passenger_id < b.passenger_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN n_first <= 3 THEN 'new' WHEN n_second <= 3 THEN 'lost' ELSE 'kept' END AS status
FROM counts
WHERE n_first > 3 OR n_second > 3
