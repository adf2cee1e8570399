SELECT n_num, count(DISTINCT generated_date) AS count FROM ingested GROUP BY n_num
