SELECT aircraft, parsed_time, lat, lon, altitude,
       arg_max(ground_speed, (parsed_time, ground_speed)) OVER w AS ground_speed,
       arg_max(track, (parsed_time, track)) OVER w AS track,
       arg_max(vertical_rate, (parsed_time, vertical_rate)) OVER w AS vertical_rate,
       arg_max(squawk, (parsed_time, squawk)) OVER w AS squawk,
       arg_max(nullif(trim(callsign, ' '), ''), (parsed_time, trim(callsign, ' '))) OVER w AS callsign
FROM heard
WINDOW w AS (PARTITION BY aircraft ORDER BY parsed_time RANGE INTERVAL 5 MINUTE PRECEDING)
QUALIFY located
