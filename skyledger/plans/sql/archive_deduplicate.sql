SELECT * EXCLUDE (parsed_time), min(parsed_time) AS parsed_time, count(*) AS copies
FROM squitters GROUP BY ALL
