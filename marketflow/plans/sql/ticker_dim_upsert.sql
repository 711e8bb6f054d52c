WITH dim AS (
  SELECT sym AS symbol, company_name, established, sector, industry, exchange FROM (
    SELECT *, trim(symbol) AS sym, row_number() OVER (PARTITION BY trim(symbol) ORDER BY seq DESC) AS rn
    FROM ticker_updates) x
  WHERE rn = 1
)
SELECT * FROM dim
