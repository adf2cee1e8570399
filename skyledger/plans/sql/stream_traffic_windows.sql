WITH stamped AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, generated_date + TRY_CAST(generated_time AS TIME)) AS bucket
    FROM squitters
    WHERE generated_date IS NOT NULL
      AND regexp_full_match(generated_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}\.[0-9]{6}')
)
SELECT bucket - to_minutes(back) AS window_start, count(*) AS messages,
       count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS positions, max(altitude) AS max_altitude
FROM stamped, unnest([0, 5]) AS shifts(back) GROUP BY ALL
