WITH rates AS (
    SELECT aircraft, parsed_time, max(vertical_rate) AS rate,
           CASE WHEN rate > 300 THEN 'climb' WHEN rate < -300 THEN 'descent' ELSE 'level' END AS phase
    FROM heard WHERE vertical_rate IS NOT NULL GROUP BY aircraft, parsed_time
),
marked AS (
    SELECT *, phase = lag(phase) OVER w AND parsed_time <= lag(parsed_time) OVER w + INTERVAL 15 MINUTE AS same
    FROM rates WINDOW w AS (PARTITION BY aircraft ORDER BY parsed_time)
),
numbered AS (
    SELECT *, count(*) FILTER (same IS NOT TRUE) OVER (PARTITION BY aircraft ORDER BY parsed_time) AS run
    FROM marked
)
SELECT aircraft, min(parsed_time) AS phase_start, max(parsed_time) AS phase_end, phase,
       count(*) AS readings, avg(rate) AS mean_rate
FROM numbered GROUP BY aircraft, run, phase
