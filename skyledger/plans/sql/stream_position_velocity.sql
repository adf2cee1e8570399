SELECT aircraft, time_bucket(INTERVAL 30 SECOND, parsed_time) AS slot_start,
       arg_max(lat, (parsed_time, lat, lon)) FILTER (located) AS lat,
       arg_max(lon, (parsed_time, lat, lon)) FILTER (located) AS lon,
       arg_max(ground_speed, (parsed_time, ground_speed, track)) FILTER (moving) AS ground_speed,
       arg_max(track, (parsed_time, ground_speed, track)) FILTER (moving) AS track
FROM (SELECT *, ground_speed IS NOT NULL AND track IS NOT NULL AS moving FROM heard)
GROUP BY aircraft, slot_start HAVING bool_or(located) AND bool_or(moving)
