WITH deciding AS (
    FROM tracker_changes
    QUALIFY row_number() OVER (PARTITION BY n_num_tracked, changed_at ORDER BY change_id DESC) = 1
)
SELECT hex_ident, n_num, parsed_time, altitude, lat, lon, change_id
FROM heard ASOF LEFT JOIN deciding ON n_num = n_num_tracked AND parsed_time >= changed_at
WHERE CASE WHEN change_id IS NULL THEN n_num IN (SELECT n_num_tracked FROM plane_tracker WHERE active)
           ELSE active AND NOT removed END
