WITH RECURSIVE reports AS (
    SELECT DISTINCT aircraft, parsed_time, lat, lon, floor(128 * lat)::INT AS y, floor(128 * lon)::INT AS x
    FROM heard WHERE located AND is_on_ground <> 0
),
dense AS (SELECT y, x FROM reports GROUP BY ALL HAVING count(*) >= 5),
reached(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x FROM reached AS r JOIN dense AS d ON abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1
),
sites AS (SELECT y, x, min([to_y, to_x]) AS corner FROM reached GROUP BY ALL)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS reports,
       count(DISTINCT aircraft) AS aircraft_count, avg(lat) AS lat, avg(lon) AS lon
FROM reports JOIN sites USING (y, x) GROUP BY corner
