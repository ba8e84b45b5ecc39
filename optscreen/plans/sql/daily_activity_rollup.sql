WITH lines AS (SELECT DISTINCT ON (line_id) * FROM unusual_volume WHERE symbol IS NOT NULL),
agg AS (
  SELECT CAST(timezone('UTC', scan_ts) AS DATE) AS day, symbol, count(*) AS lines,
         CAST(coalesce(sum(volume) FILTER (WHERE type = 'Call'), 0) AS BIGINT) AS call_volume,
         CAST(coalesce(sum(volume) FILTER (WHERE type = 'Put'), 0) AS BIGINT) AS put_volume,
         max(multiple) AS max_multiple, count(DISTINCT scan_ts) AS snapshots
  FROM lines GROUP BY 1, 2
)
SELECT day, symbol, lines, call_volume, put_volume,
       CASE WHEN call_volume <> 0 THEN put_volume / call_volume END AS put_call_ratio,
       max_multiple, snapshots
FROM agg
