SELECT * FROM unusual_volume
WHERE price >= 15 AND NOT isnan(price) AND volume > 1000
