WITH reports AS (
    SELECT altitude, distance_nm, radians(lat) AS phi, radians(lon + 105) AS east
    FROM archived
    WHERE altitude IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND distance_nm > 0 AND distance_nm <= 300
),
bearings AS (
    SELECT *, (360 + degrees(atan2(sin(east) * cos(phi),
               cos(radians(40)) * sin(phi) - sin(radians(40)) * cos(phi) * cos(east)))) % 360 AS bearing
    FROM reports
)
SELECT (floor(bearing / 10) * 10)::INT AS sector, (floor(altitude / 10000) * 10000)::BIGINT AS altitude_band,
       count(*) AS positions, max(distance_nm) AS max_nm, avg(distance_nm) AS mean_nm
FROM bearings GROUP BY ALL
