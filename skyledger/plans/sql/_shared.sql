-- Definitions that the statements in this folder build on. They are written for clarity and in a
-- different way from the Spark code: tail numbers are enumerated, and windows span whole aircraft.
WITH letters AS (
    SELECT chr(code::INT) AS letter FROM range(65, 91) AS codes(code) WHERE letter NOT IN ('I', 'O')
),
letter_endings AS (
    SELECT '' AS letters
    UNION ALL SELECT letter FROM letters
    UNION ALL SELECT a.letter || b.letter FROM letters AS a, letters AS b
),
digit_runs AS (
    SELECT substr(number::VARCHAR, 2) AS digits
    FROM range(1, 20000) AS numbers(number)
    WHERE starts_with(number::VARCHAR, '1')
),
endings AS (
    SELECT digits || letters AS ending,
           row_number() OVER (ORDER BY translate(ending, '0123456789', 'abcdefghij')) - 1 AS place
    FROM digit_runs, letter_endings
    WHERE length(ending) <= 4
),
tail_list AS NOT MATERIALIZED (
    SELECT printf('A%05X', (digit - 1) * 101711 + place + 1) AS address,
           'N' || digit || ending AS n_num,
           CASE WHEN digit <= 9 THEN n_num END AS n_num_strict
    FROM endings, range(1, 12) AS first_digits(digit)
    WHERE length(address) = 6
    UNION ALL SELECT 'A00000', 'N', NULL
),

-- Raw reads, joined per connection and cut into lines, all as hex digits.
reads AS (
    SELECT *, sum(2 * octet_length(payload)) OVER (PARTITION BY connection_id ORDER BY read_id) AS read_end
    FROM (SELECT DISTINCT * FROM feed_reads WHERE octet_length(payload) > 0)
),
connections AS (
    SELECT connection_id,
           regexp_extract_all(string_agg(hex(payload), '' ORDER BY read_id), '(?:..)*?0A|.+') AS lines
    FROM reads GROUP BY connection_id
),
read_lines AS (
    SELECT *, sum(length(line)) OVER (PARTITION BY connection_id ORDER BY line_no) AS line_end
    FROM (SELECT connection_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM connections)
),

-- Lines with the wrong number of fields, cut before every 'MSG,'.
glued_lines AS (
    SELECT *, string_split(replace(value, chr(13), ''), 'MSG,') AS parts
    FROM feed_lines WHERE len(string_split(value, ',')) <> 22
),

-- Every line of each source, checked and typed.
all_lines AS NOT MATERIALIZED (
    SELECT 'feed' AS source, line_id, value, arrival, true AS decodes FROM feed_lines
    UNION ALL BY NAME
    SELECT 'glued' AS source, line_id, generate_subscripts(parts, 1)::INT - 1 AS part,
           unnest(parts[1:1] || ['MSG,' || rest FOR rest IN parts[2:]]) AS value, arrival, true AS decodes
    FROM glued_lines
    UNION ALL BY NAME
    SELECT 'reads' AS source, l.connection_id, line_no AS line_id,
           rtrim(try(decode(unhex(line))), chr(10)) AS value, arrival, value IS NOT NULL AS decodes
    FROM read_lines AS l ASOF JOIN reads AS r ON l.connection_id = r.connection_id AND line_end <= read_end
),
split_lines AS NOT MATERIALIZED (
    SELECT *, string_split(replace(value, chr(13), ''), ',') AS f
    FROM all_lines WHERE replace(value, chr(13), '') <> '' OR NOT decodes
),
checked_lines AS NOT MATERIALIZED (
    SELECT *, CASE
        WHEN NOT decodes THEN 'bad_encoding'
        WHEN len(f) <> 22 THEN 'field_count'
        WHEN NOT list_bool_and([regexp_full_match(x, '([+-]?[0-9]+)?') FOR x IN [f[6], f[12]] || f[18:22]])
          OR NOT list_bool_and([regexp_full_match(x, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?')
                                FOR x IN f[13:17]]) THEN 'bad_number'
        WHEN f[15] <> '' AND f[16] = '' THEN 'lat_without_lon'
        WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') FOR x IN f[2:4]])
          OR NOT list_bool_and([regexp_full_match(x, '[0-9]{4}([/-][0-9]{1,2}){2}') AND x[1:4] <> '0000'
                                AND try_strptime(replace(x, '-', '/'), '%Y/%m/%d') IS NOT NULL
                                FOR x IN [f[7], f[9]]])
          OR NOT list_bool_and([regexp_full_match(x, '([01]?[0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?')
                                FOR x IN [f[8], f[10]]]) THEN 'bad_header'
        WHEN list_bool_or([x <> '' AND TRY_CAST(x AS INT) IS NULL FOR x IN f[2:4] || [f[12]]])
          OR list_bool_or([x <> '' AND TRY_CAST(x AS SMALLINT) IS NULL FOR x IN [f[6]] || f[18:22]])
          OR list_bool_or([x <> '' AND isfinite(TRY_CAST(x AS FLOAT)) IS NOT TRUE FOR x IN f[13:14]])
          OR list_bool_or([x <> '' AND isfinite(TRY_CAST(x AS DOUBLE)) IS NOT TRUE FOR x IN f[15:16]])
          OR f[17] <> '' AND TRY_CAST(round(TRY_CAST(f[17] AS DOUBLE)) AS SMALLINT) IS NULL THEN 'out_of_range'
        END AS reason
    FROM split_lines
),
typed AS NOT MATERIALIZED (
    SELECT source, connection_id, line_id, part, 'MSG' AS message_type,
           TRY_CAST(f[2] AS INT) AS transmission_type,
           TRY_CAST(f[3] AS INT) AS session_id,
           TRY_CAST(f[4] AS INT) AS aircraft_id,
           f[5] AS hex_ident,
           TRY_CAST(f[6] AS SMALLINT) AS flight_id,
           try_strptime(replace(f[7], '-', '/'), '%Y/%m/%d')::DATE AS generated_date,
           strftime(DATE '2000-01-01' + TRY_CAST(f[8] AS TIME), '%H:%M:%S.%f') AS generated_time,
           try_strptime(replace(f[9], '-', '/'), '%Y/%m/%d')::DATE AS logged_date,
           strftime(DATE '2000-01-01' + TRY_CAST(f[10] AS TIME), '%H:%M:%S.%f') AS logged_time,
           f[11] AS callsign,
           TRY_CAST(f[12] AS INT) AS altitude,
           TRY_CAST(f[13] AS FLOAT) AS ground_speed,
           TRY_CAST(f[14] AS FLOAT) AS track,
           TRY_CAST(f[15] AS DOUBLE) AS lat,
           TRY_CAST(f[16] AS DOUBLE) AS lon,
           TRY_CAST(round(TRY_CAST(f[17] AS DOUBLE)) AS SMALLINT) AS vertical_rate,
           TRY_CAST(f[18] AS SMALLINT) AS squawk,
           TRY_CAST(f[19] AS SMALLINT) AS alert,
           TRY_CAST(f[20] AS SMALLINT) AS emergency,
           TRY_CAST(f[21] AS SMALLINT) AS spi,
           TRY_CAST(f[22] AS SMALLINT) AS is_on_ground,
           arrival AS parsed_time
    FROM checked_lines WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT 'archive' AS source, * FROM squitters
),
enriched AS NOT MATERIALIZED (
    SELECT typed.*, n_num, n_num_strict,
           CASE WHEN isfinite(lat) AND isfinite(lon) THEN 2 * 6371.0088 / 1.852 * asin(sqrt(least(1, greatest(0,
               sin(radians(lat - 40) / 2) ^ 2
               + cos(radians(40)) * cos(radians(lat)) * sin(radians(lon + 105) / 2) ^ 2)))) END AS distance_nm,
           distance_nm * 1.852 / 1.609344 AS distance_miles
    FROM typed LEFT JOIN tail_list ON upper(hex_ident) = address
),
archived AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source, connection_id, line_id, part) FROM enriched WHERE source = 'archive'
),
ingested AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source, connection_id, part, n_num_strict) FROM enriched WHERE source = 'feed'
),

-- Aircraft, their sessions and their fixes.
heard AS NOT MATERIALIZED (
    SELECT *, upper(hex_ident) AS aircraft, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located
    FROM archived WHERE hex_ident <> '' AND parsed_time IS NOT NULL
),
instants AS (
    SELECT aircraft, parsed_time, lag(parsed_time) OVER (PARTITION BY aircraft ORDER BY parsed_time) AS before
    FROM (SELECT DISTINCT aircraft, parsed_time FROM heard)
),
session_starts AS (
    SELECT aircraft, parsed_time,
           max(parsed_time) FILTER (before IS NULL OR parsed_time > before + INTERVAL 15 MINUTE)
               OVER (PARTITION BY aircraft ORDER BY parsed_time) AS session_start
    FROM instants
),
sessioned AS NOT MATERIALIZED (
    SELECT * FROM heard JOIN session_starts USING (aircraft, parsed_time)
),
sightings AS (
    SELECT aircraft, session_start, max(parsed_time) AS session_end, n_num, n_num_strict, count(*) AS messages
    FROM sessioned GROUP BY ALL
),
fixes AS (
    SELECT aircraft, session_start, parsed_time, lat, lon FROM sessioned WHERE located
    QUALIFY row_number() OVER (PARTITION BY aircraft, parsed_time ORDER BY lat, lon) = 1
),
legs AS (
    SELECT *, lag(parsed_time) OVER w AS previous_time, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM fixes WINDOW w AS (PARTITION BY aircraft ORDER BY parsed_time)
),
last_states AS (
    SELECT aircraft, count(*) AS messages, max(parsed_time) AS last_seen,
           arg_max(nullif(trim(callsign, ' '), ''), (parsed_time, trim(callsign, ' '))) AS callsign,
           arg_max(altitude, (parsed_time, altitude)) AS altitude,
           arg_max(ground_speed, (parsed_time, ground_speed)) AS ground_speed,
           arg_max(track, (parsed_time, track)) AS track,
           arg_max(vertical_rate, (parsed_time, vertical_rate)) AS vertical_rate,
           arg_max(squawk, (parsed_time, squawk)) AS squawk,
           arg_max(lat, (parsed_time, lat, lon)) FILTER (located) AS lat,
           arg_max(lon, (parsed_time, lat, lon)) FILTER (located) AS lon
    FROM heard GROUP BY aircraft
),

-- Takeoffs and landings.
ground_readings AS (
    SELECT aircraft, parsed_time, CASE WHEN bool_or(is_on_ground <> 0) THEN 'g' ELSE 'a' END AS state
    FROM heard WHERE is_on_ground IS NOT NULL GROUP BY ALL
),
ground_changes AS (
    SELECT aircraft, parsed_time AS event_time,
           CASE lag(state, 2) OVER w || lag(state) OVER w || state || lead(state) OVER w
               WHEN 'ggaa' THEN 'takeoff' WHEN 'aagg' THEN 'landing' END AS movement
    FROM ground_readings
    WINDOW w AS (PARTITION BY aircraft ORDER BY parsed_time)
    QUALIFY movement IS NOT NULL
        AND lag(parsed_time) OVER w <= lag(parsed_time, 2) OVER w + INTERVAL 15 MINUTE
        AND parsed_time <= lag(parsed_time) OVER w + INTERVAL 15 MINUTE
        AND lead(parsed_time) OVER w <= parsed_time + INTERVAL 15 MINUTE
),
placed_changes AS (
    SELECT c.*, lat, lon
    FROM ground_changes AS c
    LEFT JOIN fixes AS f ON f.aircraft = c.aircraft
        AND parsed_time BETWEEN event_time - INTERVAL 2 MINUTE AND event_time + INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY c.aircraft, event_time
        ORDER BY abs(epoch_us(parsed_time) - epoch_us(event_time)), parsed_time) = 1
),
movements AS (
    SELECT aircraft, event_time, movement, (
        SELECT arg_min(airfield_id, (nm, airfield_id)) FILTER (nm <= 5)
        FROM (
            SELECT airfield_id, 2 * 6371.0088 / 1.852 * asin(sqrt(least(1,
                sin(radians(a.lat - c.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(c.lat)) * sin(radians(a.lon - c.lon) / 2) ^ 2))) AS nm
            FROM airfields AS a WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND c.lat IS NOT NULL)
        ) AS airfield_id
    FROM placed_changes AS c
)
