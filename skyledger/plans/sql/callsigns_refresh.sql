SELECT callsign, hex_ident, n_num, parsed_time::DATE AS date_seen,
       max(parsed_time) AS last_seen, min(parsed_time) AS first_seen,
       CASE WHEN bool_and(source = 'feed') THEN 'inserted'
            WHEN bool_and(source = 'archive') THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM enriched WHERE source IN ('archive', 'feed') AND callsign <> '' GROUP BY ALL
