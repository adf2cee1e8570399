WITH months AS (
    SELECT lower(trim(pilot_name, ' ')) AS pilot, *,
           unnest(range(date_trunc('month', start_time)::TIMESTAMP, end_time, INTERVAL 1 MONTH)) AS month
    FROM flight_log WHERE pilot <> '' AND start_time < end_time
),
clipped AS (
    SELECT pilot, month, n_num_log, epoch_us(greatest(start_time, month)) AS since,
           epoch_us(least(end_time, month + INTERVAL 1 MONTH)) AS until
    FROM months
),
steps AS (
    SELECT pilot, month, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM clipped
),
stretches AS (
    SELECT pilot, month, sum(step) OVER w AS airborne, lead(moment) OVER w - moment AS micros
    FROM steps WINDOW w AS (PARTITION BY pilot, month ORDER BY moment)
)
SELECT pilot, month::DATE AS month_start, count(*) AS flights, count(DISTINCT n_num_log) AS tail_numbers,
       (SELECT sum(micros) / 3.6e9 FROM stretches AS s
        WHERE s.pilot = c.pilot AND s.month = c.month AND airborne > 0) AS hours
FROM clipped AS c GROUP BY pilot, month
