SELECT aircraft, session_start, session_end, n_num, messages
FROM sightings ANTI JOIN (
    FROM sessioned JOIN flight_log ON n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time
) USING (aircraft, session_start)
WHERE n_num IN (SELECT n_num_log FROM flight_log)
