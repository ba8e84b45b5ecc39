WITH lines AS (SELECT DISTINCT ON (line_id) * FROM unusual_volume)
SELECT symbol, count(*) AS lines,
       count(*) FILTER (WHERE (type = 'Call' AND sizzle_type = 'Puts') OR (type = 'Put' AND sizzle_type = 'Calls')) AS mismatched,
       count(*) FILTER (WHERE (type = 'Call' AND sizzle_type = 'Puts') OR (type = 'Put' AND sizzle_type = 'Calls')) / count(*) AS share
FROM lines WHERE symbol IS NOT NULL GROUP BY symbol
