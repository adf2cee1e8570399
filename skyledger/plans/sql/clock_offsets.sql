WITH offsets AS (
    SELECT date_trunc('hour', parsed_time) AS hour_start,
           epoch_us(parsed_time) - epoch_us(generated_date + TRY_CAST(generated_time AS TIME)) AS micros
    FROM squitters
    WHERE micros IS NOT NULL AND regexp_full_match(generated_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}\.[0-9]{6}')
),
medians AS (
    SELECT hour_start, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS middle FROM offsets GROUP BY ALL
)
SELECT hour_start, count(*) AS messages, middle / 1e6 AS median_offset, min(micros) / 1e6 AS min_offset,
       max(micros) / 1e6 AS max_offset, count(*) FILTER (micros > middle + 60000000) AS late_messages
FROM offsets JOIN medians USING (hour_start) GROUP BY hour_start, middle
