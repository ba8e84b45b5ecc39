SELECT fetched_date, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE ebitda IS NULL OR isnan(ebitda)) AS missing_ebitda,
       count(*) FILTER (WHERE ebitda <= 0 AND NOT isnan(ebitda)) AS nonpositive_ebitda,
       coalesce(CAST(fetched_date AS TIMESTAMP) >= TIMESTAMP '2026-12-31 18:00:00' - INTERVAL 1 DAY, false) AS fresh
FROM fundamentals_cache GROUP BY fetched_date
