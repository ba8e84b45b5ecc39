SELECT DISTINCT line_id, symbol, scan_ts, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(scan_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM unusual_volume
WHERE ingested_at > scan_ts + INTERVAL 1 HOUR
