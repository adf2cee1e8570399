WITH flown AS (
    SELECT DISTINCT parsed_time::DATE AS date_seen, aircraft, upper(trim(callsign, ' ')) AS name
    FROM heard WHERE regexp_matches(name, '^[A-Z]{3}[0-9]')
),
operators AS (
    SELECT date_seen, name[1:3] AS operator_code, count(*) AS flights, count(DISTINCT aircraft) AS aircraft_count
    FROM flown GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY date_seen ORDER BY flights DESC, operator_code))::INT AS place
FROM operators QUALIFY place <= 10
