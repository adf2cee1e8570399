WITH senders AS (
    SELECT upper(hex_ident) AS aircraft, n_num, n_num_strict, count(*) AS messages FROM archived GROUP BY ALL
)
SELECT s.aircraft, s.n_num, s.messages, t.address AS true_address,
       coalesce(genuine.messages, 0) AS true_messages,
       EXISTS (FROM plane_tracker WHERE n_num_tracked = s.n_num AND active) AS watched,
       EXISTS (FROM flight_log WHERE n_num_log = s.n_num) AS logged
FROM senders AS s
LEFT JOIN tail_list AS t ON t.n_num_strict = s.n_num
LEFT JOIN senders AS genuine ON genuine.aircraft = t.address
WHERE s.n_num IS NOT NULL AND s.n_num_strict IS NULL
