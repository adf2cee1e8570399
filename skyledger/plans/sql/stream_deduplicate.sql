SELECT replace(value, chr(13), '') AS line_text, line_id, arrival
FROM feed_lines WHERE line_text <> ''
QUALIFY row_number() OVER (PARTITION BY line_text ORDER BY arrival, line_id) = 1
