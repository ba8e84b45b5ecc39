SELECT * FROM fundamentals_cache
WHERE CAST(fetched_date AS TIMESTAMP) >= TIMESTAMP '2026-12-31 18:00:00' - INTERVAL 1 DAY
