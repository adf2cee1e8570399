SELECT * EXCLUDE (line_id) FROM ingested
