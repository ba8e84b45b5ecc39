WITH lines AS (SELECT DISTINCT ON (line_id) line_id, scan_ts, expiry FROM unusual_volume),
p AS (
  SELECT line_id, scan_ts,
    CASE
      WHEN regexp_matches(expiry, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(expiry, '%m/%d/%Y') AS DATE)
      WHEN regexp_matches(expiry, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE)
    END AS expiry_date
  FROM lines
)
SELECT line_id, expiry_date,
       CAST(datediff('day', CAST(timezone('UTC', scan_ts) AS DATE), expiry_date) AS INTEGER) AS days_to_expiry
FROM p
