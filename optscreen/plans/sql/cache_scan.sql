SELECT id, symbol, overallrisk, sharesshort,
       CASE WHEN isnan(enterprisetoebitda) THEN NULL ELSE enterprisetoebitda END AS enterprisetoebitda,
       CASE WHEN isnan(ebitda) THEN NULL ELSE ebitda END AS ebitda,
       CASE WHEN isnan(quickratio) THEN NULL ELSE quickratio END AS quickratio,
       CASE WHEN isnan(currentratio) THEN NULL ELSE currentratio END AS currentratio,
       CASE WHEN isnan(revenuegrowth) THEN NULL ELSE revenuegrowth END AS revenuegrowth,
       fetched_date, industry
FROM fundamentals_cache
