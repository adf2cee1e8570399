SELECT log_id, n_num_log, start_time, min(session_end) AS proposed_end
FROM flight_log LEFT JOIN sightings
    ON n_num = n_num_log AND session_end > start_time AND session_start <= start_time + INTERVAL 1 HOUR
WHERE start_time IS NOT NULL AND end_time IS NULL
GROUP BY ALL
