WITH days AS (
    SELECT DISTINCT n_num, generated_date AS day FROM archived WHERE n_num IS NOT NULL AND day IS NOT NULL
),
firsts AS (FROM days AS d ANTI JOIN days AS e ON e.n_num = d.n_num AND e.day = d.day - 1),
lasts AS (FROM days AS d ANTI JOIN days AS e ON e.n_num = d.n_num AND e.day = d.day + 1),
runs AS (
    SELECT f.n_num, f.day AS first_day, l.day - f.day + 1 AS length
    FROM firsts AS f ASOF JOIN lasts AS l ON f.n_num = l.n_num AND f.day <= l.day
)
SELECT n_num, sum(length)::BIGINT AS days_seen, count(*) AS streaks, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS streak_start
FROM runs GROUP BY n_num
