SELECT * EXCLUDE (line_id) FROM ingested
UNION ALL BY NAME
SELECT * EXCLUDE (n_num_strict) FROM archived
