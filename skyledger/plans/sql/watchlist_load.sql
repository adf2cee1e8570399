SELECT n_num_tracked, active, NULL::BIGINT AS upload_id FROM plane_tracker
UNION ALL
SELECT n_num_tracked, active, upload_id FROM tracker_uploads
WHERE upload_id NOT IN (
    SELECT upload_id FROM tracker_uploads
    QUALIFY n_num_tracked IS NULL
        OR n_num_tracked IN (SELECT n_num_tracked FROM plane_tracker)
        OR count(*) OVER (PARTITION BY n_num_tracked) > 1
)
