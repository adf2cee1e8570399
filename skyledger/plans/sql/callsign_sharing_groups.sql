WITH RECURSIVE uses AS (
    SELECT DISTINCT aircraft, upper(trim(callsign, ' ')) AS name
    FROM heard WHERE regexp_full_match(name, '[A-Z][A-Z0-9]{1,7}')
),
reached(aircraft, other) AS (
    SELECT aircraft, aircraft FROM uses
    UNION
    SELECT r.aircraft, b.aircraft
    FROM reached AS r JOIN uses AS a ON a.aircraft = r.other JOIN uses AS b ON b.name = a.name
)
SELECT aircraft, min(other) AS group_id, count(DISTINCT other) AS group_size,
       (SELECT count(*) FROM uses WHERE uses.aircraft = reached.aircraft) AS callsigns
FROM reached GROUP BY aircraft
