WITH numbers AS (
    SELECT transmission_type, COLUMNS(['altitude', 'ground_speed', 'track', 'lat', 'lon', 'vertical_rate',
                                       'squawk', 'alert', 'emergency', 'spi', 'is_on_ground'])::DOUBLE
    FROM squitters
),
cells AS (
    SELECT transmission_type, field_name, CASE WHEN NOT isnan(number) THEN number END AS value
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR field_name IN (* EXCLUDE (transmission_type)))
)
SELECT transmission_type, field_name, count(*) AS messages, count(value) AS filled,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL
