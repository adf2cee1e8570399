SELECT l.connection_id, l.line_id AS line_no, reason, arrival AS parsed_time,
       e.* EXCLUDE (source, connection_id, line_id, part, n_num_strict, parsed_time)
FROM checked_lines AS l
LEFT JOIN enriched AS e ON e.source = 'reads' AND e.connection_id = l.connection_id AND e.line_id = l.line_id
WHERE l.source = 'reads'
