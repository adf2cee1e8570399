WITH journeys AS (
    SELECT aircraft, airfield_id AS origin_id, lead(airfield_id) OVER w AS destination_id,
           (epoch_us(lead(event_time) OVER w) - epoch_us(event_time)) / 6e7 AS minutes
    FROM movements
    WINDOW w AS (PARTITION BY aircraft ORDER BY event_time)
    QUALIFY movement = 'takeoff' AND lead(movement) OVER w = 'landing'
)
SELECT origin_id, destination_id, count(*) AS flights, count(DISTINCT aircraft) AS aircraft_count,
       median(minutes) AS median_minutes
FROM journeys WHERE minutes <= 180 AND origin_id IS NOT NULL AND destination_id IS NOT NULL
GROUP BY ALL
