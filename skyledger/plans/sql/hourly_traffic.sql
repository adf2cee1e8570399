WITH hours AS (
    SELECT DISTINCT parsed_time::DATE + to_hours(hour) AS hour_start
    FROM squitters, range(24) AS hours(hour) WHERE parsed_time IS NOT NULL
)
SELECT hour_start, count(parsed_time) AS messages,
       count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS positions,
       count(DISTINCT nullif(upper(hex_ident), '')) AS aircraft_count,
       count(DISTINCT n_num_strict) AS us_aircraft_count
FROM hours LEFT JOIN archived ON date_trunc('hour', parsed_time) = hour_start
GROUP BY hour_start
