SELECT * EXCLUDE (n_num, n_num_strict, distance_nm, distance_miles) FROM archived
WHERE parsed_time IS NULL
   OR parsed_time::DATE > (SELECT max(parsed_time)::DATE - 14 FROM squitters)
   OR EXISTS (FROM plane_tracker WHERE n_num = n_num_tracked AND active)
   OR EXISTS (FROM flight_log WHERE n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time)
