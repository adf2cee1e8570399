WITH deciding AS (
    SELECT * FROM tracker_changes WHERE n_num_tracked IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n_num_tracked ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT n_num_tracked, active, changed_at FROM deciding WHERE NOT removed
UNION ALL
SELECT n_num_tracked, active, NULL FROM plane_tracker ANTI JOIN deciding USING (n_num_tracked)
