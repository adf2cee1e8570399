WITH airborne AS (
    SELECT aircraft, parsed_time, lat, lon, altitude::BIGINT AS altitude
    FROM heard WHERE located AND altitude IS NOT NULL AND coalesce(is_on_ground, 0) = 0
),
pairs AS (
    SELECT a.aircraft AS aircraft_a, b.aircraft AS aircraft_b, least(a.parsed_time, b.parsed_time) AS time,
           2 * 6371.0088 / 1.852 * asin(sqrt(least(1,
               sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS nm
    FROM airborne AS a JOIN airborne AS b
        ON b.parsed_time BETWEEN a.parsed_time - INTERVAL 10 SECOND AND a.parsed_time + INTERVAL 10 SECOND
    WHERE a.aircraft < b.aircraft AND abs(a.altitude - b.altitude) <= 500
)
SELECT aircraft_a, aircraft_b, time::DATE AS date_seen, min(time) AS first_time, max(time) AS last_time,
       min(nm) AS min_distance_nm
FROM pairs WHERE nm <= 1 GROUP BY ALL
