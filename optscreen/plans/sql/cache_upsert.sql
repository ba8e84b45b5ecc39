SELECT id, symbol, overallrisk, sharesshort, enterprisetoebitda, ebitda, quickratio, currentratio,
       revenuegrowth, fetched_date, industry
FROM fundamentals_cache c
WHERE NOT EXISTS (SELECT 1 FROM provider_payloads p WHERE p.symbol = c.symbol)
UNION ALL
SELECT CAST(NULL AS BIGINT) AS id, p.symbol,
  CASE WHEN json_type(payload, '$.overallRisk') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.overallRisk') AS BIGINT) END AS overallrisk,
  CASE WHEN json_type(payload, '$.sharesShort') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.sharesShort') AS BIGINT) END AS sharesshort,
  CASE WHEN json_type(payload, '$.enterpriseToEbitda') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.enterpriseToEbitda') AS DOUBLE) END AS enterprisetoebitda,
  CASE WHEN json_type(payload, '$.ebitda') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.ebitda') AS DOUBLE) END AS ebitda,
  CASE WHEN json_type(payload, '$.quickRatio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.quickRatio') AS DOUBLE) END AS quickratio,
  CASE WHEN json_type(payload, '$.currentRatio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.currentRatio') AS DOUBLE) END AS currentratio,
  CASE WHEN json_type(payload, '$.revenueGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.revenueGrowth') AS DOUBLE) END AS revenuegrowth,
  DATE '2026-12-31' AS fetched_date,
  CASE WHEN json_type(payload, '$.industry') = 'VARCHAR' THEN json_extract_string(payload, '$.industry') END AS industry
FROM provider_payloads p
