SELECT lag(parsed_time) OVER (ORDER BY parsed_time) AS silent_from, parsed_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM squitters WHERE parsed_time IS NOT NULL
QUALIFY silent_seconds > 300
