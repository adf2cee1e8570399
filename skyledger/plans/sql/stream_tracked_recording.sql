SELECT hex_ident, n_num, altitude, ground_speed, track, lat, lon, distance_nm, vertical_rate, squawk,
       emergency, spi, is_on_ground, generated_date, generated_time, parsed_time
FROM ingested WHERE n_num IN (SELECT n_num_tracked FROM plane_tracker WHERE active)
