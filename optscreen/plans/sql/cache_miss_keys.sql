WITH keys AS (
  SELECT DISTINCT u.symbol FROM unusual_volume u JOIN liquidity l ON u.symbol = l.symbol
),
misses AS (
  SELECT k.symbol FROM keys k
  WHERE NOT EXISTS (
    SELECT 1 FROM fundamentals_cache c WHERE c.symbol = k.symbol
      AND CAST(c.fetched_date AS TIMESTAMP) >= TIMESTAMP '2026-12-31 18:00:00' - INTERVAL 1 DAY)
)
SELECT m.symbol,
  (SELECT count(*) FROM fundamentals_cache c WHERE c.symbol = m.symbol) AS cached_rows,
  (SELECT max(fetched_date) FROM fundamentals_cache c WHERE c.symbol = m.symbol) AS last_fetched,
  EXISTS (SELECT 1 FROM provider_payloads p WHERE p.symbol = m.symbol) AS provider_answers
FROM misses m
