WITH joint AS (
    SELECT a.*, a.passenger_id AS passenger1_id, b.passenger_id AS passenger2_id,
           coalesce('uk' IN (a.from_country, a.to_country), false) AS is_home
    FROM travel_steps a JOIN travel_steps b
      ON a.flight_id = b.flight_id AND a.flight_day = b.flight_day AND a.passenger_id < b.passenger_id
     AND a.from_country IS NOT DISTINCT FROM b.from_country AND a.to_country IS NOT DISTINCT FROM b.to_country
), pairs AS (
    SELECT passenger1_id, passenger2_id, count(DISTINCT flight_id) AS n_together
    FROM joint
    GROUP BY ALL
    HAVING n_together > 3
), numbered AS (
    SELECT *, count(*) FILTER (is_home) OVER (PARTITION BY passenger1_id, passenger2_id ORDER BY step_no) AS run_no
    FROM joint JOIN pairs USING (passenger1_id, passenger2_id)
), runs AS (
    SELECT passenger1_id, passenger2_id, n_together, run_no, count(DISTINCT country) FILTER (NOT is_home) AS size
    FROM numbered, unnest([from_country, to_country]) AS ends (country)
    GROUP BY ALL
)
SELECT passenger1_id, passenger2_id, n_together, max(size) AS longest_run FROM runs GROUP BY ALL
