SELECT n_num_tracked, active, count(parsed_time) AS messages,
       count(DISTINCT parsed_time::DATE) AS days_seen, max(parsed_time) AS last_seen,
       max(parsed_time) FILTER (located) AS position_time,
       arg_max(lat, (parsed_time, lat, lon)) FILTER (located) AS lat,
       arg_max(lon, (parsed_time, lat, lon)) FILTER (located) AS lon
FROM plane_tracker LEFT JOIN heard ON n_num = n_num_tracked
GROUP BY n_num_tracked, active
