WITH winners AS (
    SELECT * EXCLUDE (submitted_at) FROM flight_entries SEMI JOIN flight_log USING (log_id)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY submitted_at DESC, entry_id DESC) = 1
)
SELECT * FROM flight_log ANTI JOIN winners USING (log_id)
UNION ALL BY NAME
SELECT * FROM winners
