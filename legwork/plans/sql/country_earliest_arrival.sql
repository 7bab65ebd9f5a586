WITH RECURSIVE flown AS (
    SELECT DISTINCT from_country, to_country, flight_day
    FROM legs_with_day
    WHERE flight_id IS NOT NULL AND flight_day >= '2017-01-01'
      AND from_country IN (SELECT country_code FROM countries) AND to_country IN (SELECT country_code FROM countries)
), routes AS (
    SELECT from_country, to_country, min(flight_day) AS arrival_day, 1 AS n_legs FROM flown GROUP BY 1, 2
    UNION ALL
    -- A best route passes no country twice.
    SELECT routes.from_country, flown.to_country, min(flight_day), n_legs + 1
    FROM routes JOIN flown ON flown.from_country = routes.to_country AND flight_day > arrival_day
    WHERE n_legs < (SELECT count(*) FROM countries)
    GROUP BY routes.from_country, flown.to_country, n_legs
)
SELECT *
FROM routes
WHERE from_country <> to_country
QUALIFY row_number() OVER (PARTITION BY from_country, to_country ORDER BY arrival_day, n_legs) = 1
