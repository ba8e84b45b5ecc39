SELECT symbol, count(*) AS rows,
       count(DISTINCT (symbol, liquidity, status, rank, earning_date)) = 1 AS identical,
       count(DISTINCT liquidity) AS tiers
FROM liquidity GROUP BY symbol HAVING count(*) > 1
