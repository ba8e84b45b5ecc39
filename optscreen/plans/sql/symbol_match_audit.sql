WITH raw AS (
  SELECT 'unusual_volume' AS source, symbol FROM unusual_volume WHERE symbol IS NOT NULL
  UNION ALL
  SELECT 'liquidity' AS source, symbol FROM liquidity WHERE symbol IS NOT NULL
),
texts AS (
  SELECT source, symbol, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS rows
  FROM raw GROUP BY source, symbol
)
SELECT source, symbol, canonical, rows,
       EXISTS (SELECT 1 FROM liquidity l WHERE l.symbol = t.canonical) AS canonical_listed
FROM texts t WHERE canonical <> symbol
