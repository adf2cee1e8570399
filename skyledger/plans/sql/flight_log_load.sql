SELECT * FROM flight_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM flight_log) + row_number() OVER (ORDER BY entry_id),
       n_num_log, pilot_name, start_time, end_time
FROM flight_entries WHERE log_id IS NULL
