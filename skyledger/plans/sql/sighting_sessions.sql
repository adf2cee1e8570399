SELECT aircraft, session_start, max(parsed_time) AS session_end, n_num, count(*) AS messages,
       arg_max(nullif(trim(callsign, ' '), ''), (parsed_time, trim(callsign, ' '))) AS callsign,
       min(altitude) AS min_altitude, max(altitude) AS max_altitude
FROM sessioned GROUP BY aircraft, session_start, n_num
