SELECT owner_name, count(DISTINCT tail_number) AS tail_numbers, count(DISTINCT aircraft) AS heard,
       count(aircraft) AS sessions,
       coalesce(sum(epoch_us(session_end) - epoch_us(session_start)), 0) / 3.6e9 AS hours_in_view
FROM (SELECT DISTINCT owner_name, tail_number FROM fleet) LEFT JOIN sightings ON n_num_strict = tail_number
GROUP BY owner_name
