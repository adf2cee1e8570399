SELECT aircraft, session_start, n_num, parsed_time AS closest_time, distance_nm, altitude
FROM sessioned WHERE located AND distance_nm <= 3 AND altitude < 8000 AND coalesce(is_on_ground, 0) = 0
QUALIFY row_number() OVER (PARTITION BY aircraft, session_start ORDER BY distance_nm, parsed_time, altitude) = 1
