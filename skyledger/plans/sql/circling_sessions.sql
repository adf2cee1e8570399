WITH headings AS (
    SELECT aircraft, session_start, parsed_time, min(track)::DOUBLE AS heading
    FROM sessioned WHERE track BETWEEN 0 AND 360 AND NOT isnan(track) GROUP BY ALL
),
turns AS (
    SELECT *, heading - lag(heading) OVER (PARTITION BY aircraft, session_start ORDER BY parsed_time) AS raw,
           CASE WHEN raw >= 180 THEN raw - 360 WHEN raw < -180 THEN raw + 360 ELSE coalesce(raw, 0) END AS turn
    FROM headings
),
sums AS (
    SELECT *, sum(turn) OVER (PARTITION BY aircraft, session_start ORDER BY parsed_time) AS turned FROM turns
)
SELECT aircraft, session_start, count(*) AS headings, max(turned) - min(turned) AS sweep_degrees,
       sum(turn) AS net_degrees
FROM sums GROUP BY aircraft, session_start HAVING sweep_degrees >= 720
