SELECT aircraft, parsed_time, previous_time, lat, lon,
       2 * 6371.0088 / 1.852 * asin(sqrt(least(1,
           sin(radians(lat - lat0) / 2) ^ 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2))) AS jump_nm
FROM legs WHERE jump_nm > 1 + 1000 * epoch_us(parsed_time - previous_time) / 3.6e9
