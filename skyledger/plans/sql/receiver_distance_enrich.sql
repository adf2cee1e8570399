SELECT hex_ident, parsed_time, lat, lon, distance_nm, distance_miles FROM archived
