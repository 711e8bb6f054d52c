SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, upper(trim(symbol)) AS symbol, series, reason,
       count(*) AS n_payloads
FROM (
  SELECT requested_at, symbol, series,
         CASE WHEN NOT ok THEN 'malformed'
              WHEN json_extract(payload, '$."Error Message"') IS NOT NULL
                   AND json_type(payload, '$."Error Message"') <> 'NULL' THEN 'error_message'
              WHEN json_extract(payload, '$.Note') IS NOT NULL AND json_type(payload, '$.Note') <> 'NULL' THEN 'note'
              ELSE 'no_series' END AS reason,
         CASE WHEN ok THEN coalesce(json_type(payload, CASE WHEN series = 'daily' THEN '$."Time Series (Daily)"'
                                                            ELSE '$."Time Series (5min)"' END) = 'OBJECT', false)
              ELSE false END AS good
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
        FROM vendor_payloads WHERE series IN ('daily', 'intraday')))
WHERE NOT good
GROUP BY 1, 2, 3, 4
