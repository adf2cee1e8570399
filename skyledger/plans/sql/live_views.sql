WITH committed AS (
    SELECT 1 AS delivery, * FROM ingested
    WHERE parsed_time::DATE < (SELECT max(arrival)::DATE - 3 FROM feed_lines)
    UNION ALL SELECT 2, * FROM ingested
)
SELECT delivery, 'callsigns' AS view_name, n_num,
       count(DISTINCT (callsign, hex_ident, parsed_time::DATE)) AS amount, max(parsed_time) AS latest
FROM committed WHERE callsign <> '' GROUP BY ALL
UNION ALL SELECT delivery, 'locations', n_num, count(*), max(parsed_time)
FROM committed WHERE lat >= 0 GROUP BY ALL
UNION ALL SELECT delivery, 'log_view', n_num, count(*), max(parsed_time)
FROM committed JOIN flight_log ON n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time
GROUP BY ALL
UNION ALL SELECT delivery, 'most_seen', n_num, count(DISTINCT generated_date), NULL
FROM committed GROUP BY ALL
UNION ALL SELECT delivery, 'tracked_planes', n_num, count(*), max(parsed_time)
FROM committed JOIN plane_tracker ON n_num = n_num_tracked AND active GROUP BY ALL
