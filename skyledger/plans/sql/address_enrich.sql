WITH entries AS (
    SELECT 'fleet' AS source_table, tail_number FROM fleet
    UNION ALL SELECT 'plane_tracker', n_num_tracked FROM plane_tracker
    UNION ALL SELECT 'flight_log', n_num_log FROM flight_log
)
SELECT source_table, tail_number, lower(address) AS icao_address,
       (SELECT count(*) FROM squitters WHERE lower(hex_ident) = lower(address)) AS messages
FROM entries
LEFT JOIN (SELECT * FROM tail_list WHERE n_num_strict IS NOT NULL OR n_num = 'N') ON n_num = tail_number
