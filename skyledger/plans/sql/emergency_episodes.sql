WITH urgent AS (
    SELECT *, lag(parsed_time) OVER (PARTITION BY aircraft ORDER BY parsed_time) AS before
    FROM heard WHERE squawk IN (7500, 7600, 7700) OR emergency <> 0
),
numbered AS (
    SELECT *, count(*) FILTER (parsed_time > before + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY aircraft ORDER BY parsed_time) AS episode
    FROM urgent
)
SELECT aircraft, min(parsed_time) AS episode_start, max(parsed_time) AS episode_end, n_num,
       count(*) AS messages,
       concat_ws(',', max('7500') FILTER (squawk = 7500), max('7600') FILTER (squawk = 7600),
                 max('7700') FILTER (squawk = 7700)) AS codes
FROM numbered GROUP BY aircraft, episode, n_num
