SELECT symbol, timezone('UTC', valid_from) AS valid_from, timezone('UTC', lead(valid_from) OVER (PARTITION BY symbol ORDER BY seq)) AS valid_to,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY seq) IS NULL AS is_current,
       company_name, established, sector, industry, exchange
FROM (
  SELECT trim(symbol) AS symbol, seq, updated_at AS valid_from, company_name, established, sector, industry, exchange,
         lag((company_name, established, sector, industry, exchange)) OVER (PARTITION BY trim(symbol) ORDER BY seq) AS prev,
         row_number() OVER (PARTITION BY trim(symbol) ORDER BY seq) AS k
  FROM ticker_updates) x
WHERE k = 1 OR prev IS DISTINCT FROM (company_name, established, sector, industry, exchange)
