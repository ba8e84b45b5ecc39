WITH keys AS (
  SELECT DISTINCT u.symbol FROM unusual_volume u JOIN liquidity l ON u.symbol = l.symbol
),
fresh AS (
  SELECT c.symbol, max(c.fetched_date) AS hit_date
  FROM fundamentals_cache c JOIN keys k ON c.symbol = k.symbol
  WHERE CAST(c.fetched_date AS TIMESTAMP) >= TIMESTAMP '2026-12-31 18:00:00' - INTERVAL 1 DAY
  GROUP BY c.symbol
),
answered AS (
  SELECT DISTINCT p.symbol FROM provider_payloads p JOIN keys k ON p.symbol = k.symbol
),
lines AS (
  SELECT u.symbol, count(DISTINCT u.line_id) AS lines
  FROM unusual_volume u JOIN keys k ON u.symbol = k.symbol
  GROUP BY u.symbol
)
SELECT k.symbol,
       CASE WHEN f.hit_date IS NOT NULL THEN 'cache_hit' WHEN a.symbol IS NOT NULL THEN 'fetched' ELSE 'failed' END AS outcome,
       CASE WHEN f.hit_date IS NOT NULL THEN f.hit_date WHEN a.symbol IS NOT NULL THEN DATE '2026-12-31' END AS record_date,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
FROM keys k
LEFT JOIN fresh f ON f.symbol = k.symbol
LEFT JOIN answered a ON a.symbol = k.symbol
LEFT JOIN lines l ON l.symbol = k.symbol
