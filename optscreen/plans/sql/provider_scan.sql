WITH keys AS (
  SELECT DISTINCT u.symbol FROM unusual_volume u JOIN liquidity l ON u.symbol = l.symbol
)
SELECT p.symbol, p.payload
FROM provider_payloads p JOIN keys k ON p.symbol = k.symbol
WHERE NOT EXISTS (
  SELECT 1 FROM fundamentals_cache c WHERE c.symbol = p.symbol
    AND CAST(c.fetched_date AS TIMESTAMP) >= TIMESTAMP '2026-12-31 18:00:00' - INTERVAL 1 DAY)
