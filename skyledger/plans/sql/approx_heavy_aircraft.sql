SELECT upper(hex_ident) AS aircraft, count(*) AS estimated_messages,
       (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM squitters WHERE hex_ident <> '' GROUP BY aircraft
QUALIFY 500 * estimated_messages >= total_messages
