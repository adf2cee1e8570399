SELECT log_id, 'bad_tail' AS problem FROM flight_log ANTI JOIN tail_list ON n_num_log = n_num_strict
UNION ALL SELECT log_id, 'no_start' FROM flight_log WHERE start_time IS NULL
UNION ALL SELECT log_id, 'open' FROM flight_log WHERE end_time IS NULL
UNION ALL SELECT log_id, 'no_duration' FROM flight_log WHERE end_time <= start_time
UNION ALL SELECT log_id, 'overlap' FROM flight_log AS a
WHERE a.start_time < a.end_time AND EXISTS (
    FROM flight_log AS b
    WHERE b.log_id <> a.log_id AND b.n_num_log = a.n_num_log AND b.start_time < b.end_time
      AND b.start_time < a.end_time AND a.start_time < b.end_time)
UNION ALL SELECT log_id, 'unheard' FROM flight_log
WHERE start_time < end_time AND NOT EXISTS (
    FROM archived WHERE n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time)
