SELECT log_id, line_id, pilot_name,
       hex_ident, n_num, altitude, ground_speed, track, lat, lon, distance_nm, vertical_rate, squawk,
       emergency, spi, is_on_ground, generated_date, generated_time, parsed_time
FROM ingested JOIN flight_log ON n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time
