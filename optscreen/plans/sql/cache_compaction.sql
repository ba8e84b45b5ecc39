SELECT id, symbol, overallrisk, sharesshort, enterprisetoebitda, ebitda, quickratio, currentratio,
       revenuegrowth, fetched_date, industry
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_date DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM fundamentals_cache
) WHERE rn = 1
