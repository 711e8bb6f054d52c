WITH cur AS (
  SELECT upper(trim(stock_id)) AS stock_id, TRY_CAST(substr(date, 1, 10) AS DATE) AS date, close
  FROM bar_feed
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') AND TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(stock_id)), TRY_CAST(substr(date, 1, 10) AS DATE) ORDER BY seq DESC) = 1
), priced AS (
  SELECT * FROM cur WHERE CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf') AND close > 0
), held AS (
  SELECT *, count(*) OVER slow = 50 AND avg(close) OVER fast > avg(close) OVER slow * (1 + 1e-9) AS long,
         lag(close) OVER d AS before
  FROM priced
  WINDOW d AS (PARTITION BY stock_id ORDER BY date),
         fast AS (PARTITION BY stock_id ORDER BY date ROWS 19 PRECEDING),
         slow AS (PARTITION BY stock_id ORDER BY date ROWS 49 PRECEDING)
), grown AS (
  SELECT *, coalesce(lag(long) OVER (PARTITION BY stock_id ORDER BY date), false) AS was_long FROM held
), valued AS (
  SELECT *, product(CASE WHEN was_long THEN close / before ELSE 1 END) OVER (PARTITION BY stock_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS value
  FROM grown
), peaks AS (
  SELECT *, max(value) OVER (PARTITION BY stock_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM valued
)
SELECT stock_id, count(*) AS n_bars, count(*) FILTER (long AND NOT was_long) AS n_entries,
       arg_max(value, date) - 1 AS strategy_return, arg_max(close, date) / arg_min(close, date) - 1 AS buy_hold_return,
       max(1 - value / peak) AS max_drawdown
FROM peaks GROUP BY stock_id
