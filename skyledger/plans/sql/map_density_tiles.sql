SELECT zoom::INT AS zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS positions, count(DISTINCT nullif(upper(hex_ident), '')) AS aircraft_count,
       min(altitude) AS min_altitude
FROM squitters, range(4, 13) AS zooms(zoom)
WHERE abs(lat) <= 85 AND abs(lon) <= 180 AND lon <> 180
GROUP BY ALL
