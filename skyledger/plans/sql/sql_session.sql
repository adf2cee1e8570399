WITH stored AS (
    SELECT unnest([1, 2, 3]) AS stage, n_num, hex_ident, callsign, lat, generated_date, parsed_time FROM archived
    UNION ALL
    SELECT unnest([2, 3]), n_num, hex_ident, callsign, lat, generated_date, parsed_time FROM ingested
),
logs AS (
    SELECT unnest([1, 2]) AS stage, n_num_log AS n_num, start_time, end_time FROM flight_log
    UNION ALL
    SELECT 3, n_num_log, start_time, end_time
    FROM (FROM flight_log UNION ALL BY NAME FROM flight_entries SEMI JOIN flight_log USING (log_id))
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY submitted_at DESC NULLS LAST, entry_id DESC) = 1
),
lists AS (
    SELECT unnest([1, 2]) AS stage, n_num_tracked AS n_num, active FROM plane_tracker
    UNION ALL
    SELECT 3, n_num_tracked, active
    FROM (FROM plane_tracker UNION ALL BY NAME FROM tracker_changes) WHERE n_num_tracked IS NOT NULL
    QUALIFY removed IS NOT TRUE
        AND row_number() OVER (PARTITION BY n_num_tracked ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT stage, 'squitters' AS object_name, n_num, count(*) AS amount, max(parsed_time) AS latest
FROM stored GROUP BY ALL
UNION ALL SELECT stage, 'flight_log', n_num, count(*), max(end_time) FROM logs GROUP BY ALL
UNION ALL SELECT stage, 'plane_tracker', n_num, count(*), NULL FROM lists GROUP BY ALL
UNION ALL SELECT stage, 'callsigns', n_num, count(DISTINCT (callsign, hex_ident, parsed_time::DATE)), max(parsed_time)
FROM stored WHERE callsign <> '' GROUP BY ALL
UNION ALL SELECT stage, 'locations', n_num, count(*), max(parsed_time) FROM stored WHERE lat >= 0 GROUP BY ALL
UNION ALL SELECT stage, 'log_view', n_num, count(*), max(parsed_time)
FROM stored JOIN logs USING (stage, n_num) WHERE start_time < parsed_time AND parsed_time < end_time GROUP BY ALL
UNION ALL SELECT stage, 'most_seen', n_num, count(DISTINCT generated_date), NULL FROM stored GROUP BY ALL
UNION ALL SELECT stage, 'tracked_planes', n_num, count(*), max(parsed_time)
FROM stored JOIN lists USING (stage, n_num) WHERE active GROUP BY ALL
