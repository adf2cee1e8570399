WITH shown AS (
    SELECT 'hex_ident,n_num,altitude,ground_speed,track,lat,lon,distance_nm,vertical_rate,squawk,'
        || 'emergency,spi,is_on_ground,generated_date,generated_time,parsed_time' AS recorded
),
objects(object_name, column_names, row_count) AS (
    SELECT 'squitters',
           'message_type,transmission_type,session_id,aircraft_id,hex_ident,n_num,flight_id,'
        || 'generated_date,generated_time,logged_date,logged_time,callsign,altitude,ground_speed,'
        || 'track,lat,lon,vertical_rate,distance_nm,distance_miles,squawk,alert,emergency,spi,'
        || 'is_on_ground,parsed_time', count(*)
    FROM squitters
    UNION ALL SELECT 'flight_log', 'log_id,n_num_log,pilot_name,start_time,end_time', count(*) FROM flight_log
    UNION ALL SELECT 'plane_tracker', 'n_num_tracked,active', count(*) FROM plane_tracker
    UNION ALL SELECT 'callsigns', 'callsign,hex_ident,n_num,date_seen,last_seen,first_seen', count(*)
    FROM (SELECT DISTINCT callsign, hex_ident, parsed_time::DATE FROM squitters WHERE callsign <> '')
    UNION ALL SELECT 'locations', 'hex_ident,n_num,parsed_time,lon,lat,altitude,distance_nm', count(*)
    FROM squitters WHERE lat >= 0 OR isnan(lat)
    UNION ALL SELECT 'log_view', (FROM shown), count(*)
    FROM archived JOIN flight_log ON n_num = n_num_log AND start_time < parsed_time AND parsed_time < end_time
    UNION ALL SELECT 'most_seen', 'n_num,count', count(*) FROM (SELECT DISTINCT n_num FROM archived)
    UNION ALL SELECT 'tracked_planes', (FROM shown), count(*)
    FROM archived JOIN plane_tracker ON n_num = n_num_tracked AND active
)
SELECT stage, object_name, column_names, CASE WHEN stage = 'empty' THEN 0 ELSE row_count END AS row_count
FROM objects, unnest(['empty', 'loaded', 'repeated']) AS stages(stage)
