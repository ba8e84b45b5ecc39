SELECT u.line_id, u.scan_ts, u.ingested_at, u.symbol, u.price, u.expiry, u.strike_price, u.type,
       u.volume, u.multiple, u.sizzle_type
FROM unusual_volume u
JOIN liquidity l ON u.symbol = l.symbol
