WITH unheard AS (
    SELECT *, upper(regexp_replace(n_num_log, '[^A-Za-z0-9]', '', 'g')) AS spelling FROM flight_log
    WHERE n_num_log IS NOT NULL AND start_time < end_time AND NOT EXISTS (
        FROM archived WHERE n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time)
),
options AS (
    SELECT log_id, n_num_strict AS proposed_tail, levenshtein(spelling, n_num_strict)::INT AS edits,
           count(DISTINCT parsed_time) AS times_heard
    FROM unheard JOIN archived ON start_time < parsed_time AND parsed_time < end_time
    GROUP BY ALL
)
SELECT log_id, n_num_log, count(proposed_tail) OVER (PARTITION BY log_id) AS candidates,
       proposed_tail, edits, times_heard
FROM unheard LEFT JOIN (FROM options WHERE edits <= 1) USING (log_id)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY edits, times_heard DESC, proposed_tail) = 1
