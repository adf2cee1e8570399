WITH recorded AS (
    SELECT log_id, n_num_log, parsed_time, altitude, ground_speed, lat, lon
    FROM flight_log LEFT JOIN archived ON n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time
),
steps AS (
    SELECT log_id, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
           (epoch_us(parsed_time) - epoch_us(lag(parsed_time) OVER w)) / 3.6e9 AS hours
    FROM recorded WHERE abs(lat) <= 90 AND abs(lon) <= 180
    WINDOW w AS (PARTITION BY log_id ORDER BY parsed_time, lat, lon)
),
measured AS (
    SELECT log_id, hours, 2 * 6371.0088 / 1.852 * asin(sqrt(least(1,
        sin(radians(lat - lat0) / 2) ^ 2
        + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2))) AS nm
    FROM steps
)
SELECT log_id, n_num_log, count(parsed_time) AS messages,
       min(parsed_time) AS first_seen, max(parsed_time) AS last_seen,
       max(altitude) AS max_altitude, max(ground_speed) AS max_ground_speed,
       (SELECT coalesce(sum(nm), 0) FROM measured AS m
        WHERE m.log_id = recorded.log_id AND nm <= 1 + 1000 * hours) AS flown_nm
FROM recorded GROUP BY log_id, n_num_log
