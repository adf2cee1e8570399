SELECT n_num, count(DISTINCT generated_date) AS count FROM archived GROUP BY n_num
