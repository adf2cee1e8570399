SELECT aircraft, claimed AS callsign, n_num_strict, count(*) AS messages,
       min(parsed_time) AS first_seen, max(parsed_time) AS last_seen
FROM (SELECT *, upper(trim(callsign, ' ')) AS claimed FROM heard)
WHERE claimed IN (SELECT n_num_strict FROM tail_list) AND claimed IS DISTINCT FROM n_num_strict
GROUP BY ALL
