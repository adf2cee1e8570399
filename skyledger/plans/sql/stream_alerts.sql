WITH triggers AS (
    SELECT aircraft, parsed_time, 'watched' AS alert_kind
    FROM heard JOIN plane_tracker ON n_num = n_num_tracked AND active
    UNION ALL
    SELECT aircraft, parsed_time,
           CASE squawk WHEN 7500 THEN 'hijack' WHEN 7600 THEN 'radio_failure' ELSE 'emergency' END
    FROM heard WHERE squawk IN (7500, 7600, 7700)
)
SELECT aircraft, parsed_time::DATE AS date_seen, alert_kind, min(parsed_time) AS trigger_time
FROM triggers GROUP BY ALL
