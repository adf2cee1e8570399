WITH visits AS (SELECT DISTINCT aircraft, parsed_time::DATE AS date_seen FROM heard),
with_last AS (
    SELECT *, (SELECT max(date_seen) FROM visits AS e
               WHERE e.aircraft = v.aircraft AND e.date_seen < v.date_seen) AS last_visit
    FROM visits AS v
)
SELECT date_seen, count(*) FILTER (last_visit IS NULL) AS new_aircraft,
       count(last_visit) AS returning_aircraft,
       count(*) FILTER (date_seen - last_visit >= 7) AS back_after_week,
       (SELECT count(DISTINCT aircraft) FROM visits WHERE visits.date_seen <= w.date_seen) AS total_aircraft
FROM with_last AS w GROUP BY date_seen
