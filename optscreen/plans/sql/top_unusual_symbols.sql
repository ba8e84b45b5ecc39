WITH lines AS (SELECT DISTINCT ON (line_id) * FROM unusual_volume),
totals AS (
  SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS lines
  FROM lines WHERE symbol IS NOT NULL AND volume IS NOT NULL GROUP BY symbol
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol ASC) AS INTEGER) AS position, symbol, total_volume, lines
  FROM totals
) WHERE position <= 20
