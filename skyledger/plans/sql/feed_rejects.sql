SELECT line_id, value, arrival AS parsed_time, reason
FROM checked_lines WHERE source = 'feed' AND reason IS NOT NULL
