SELECT DISTINCT trim(symbol) AS symbol FROM ticker_updates
