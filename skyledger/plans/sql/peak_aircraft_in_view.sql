WITH moments AS (
    SELECT session_start AS moment FROM sightings UNION SELECT parsed_time::DATE::TIMESTAMP FROM heard
)
SELECT moment::DATE AS date_seen, count(*) AS peak_aircraft, moment AS peak_time
FROM moments JOIN sightings ON moment BETWEEN session_start AND session_end
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY date_seen ORDER BY peak_aircraft DESC, moment) = 1
