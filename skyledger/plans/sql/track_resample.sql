WITH ticks AS (
    SELECT *, unnest(range(date_trunc('minute', previous_time), parsed_time, INTERVAL 30 SECOND)) AS tick
    FROM legs WHERE parsed_time <= previous_time + INTERVAL 5 MINUTE
),
shares AS (
    SELECT *, epoch_us(tick - previous_time) / epoch_us(parsed_time - previous_time) AS share
    FROM ticks WHERE tick > previous_time
)
SELECT aircraft, tick, lat0 + (lat - lat0) * share AS lat, lon0 + (lon - lon0) * share AS lon FROM shares
UNION ALL
SELECT aircraft, parsed_time, lat, lon FROM fixes WHERE epoch_us(parsed_time) % 30000000 = 0
