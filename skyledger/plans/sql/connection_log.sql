WITH spans AS (
    SELECT connection_id, min(arrival) AS first_read, max(arrival) AS last_read, count(*) AS reads,
           sum(octet_length(payload))::BIGINT AS bytes,
           count(*) FILTER (right(hex(payload), 2) NOT IN ('', '0A')) AS cut_reads,
           last(octet_length(payload) ORDER BY read_id) = 0 AS closed_by_receiver
    FROM (SELECT DISTINCT * FROM feed_reads) GROUP BY connection_id
)
SELECT *, (SELECT min(greatest(epoch_us(s.first_read) - epoch_us(e.last_read), 0)) / 1e6 FROM spans AS e
           WHERE (e.first_read, e.connection_id) < (s.first_read, s.connection_id)) AS seconds_offline
FROM spans AS s
