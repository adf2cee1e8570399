SELECT l.arrival::DATE AS arrival_date, count(*) AS lines_read,
       count(*) FILTER (j.line_id IS NULL) AS ignored,
       count(reason) AS rejected,
       count(j.line_id) FILTER (reason IS NULL) AS rows_added,
       (sum(rows_added) OVER (ORDER BY arrival_date))::BIGINT AS rows_added_total
FROM feed_lines AS l LEFT JOIN checked_lines AS j ON source = 'feed' AND j.line_id = l.line_id
GROUP BY arrival_date
