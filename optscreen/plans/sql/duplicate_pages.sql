WITH g AS (
  SELECT page_id, captured_at,
         first_value(page_id) OVER (PARTITION BY report, html ORDER BY page_id) AS first_page_id,
         first_value(captured_at) OVER (PARTITION BY report, html ORDER BY page_id) AS first_at
  FROM report_pages
)
SELECT page_id, first_page_id,
       CAST(floor((epoch_us(captured_at) - epoch_us(first_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM g WHERE page_id <> first_page_id
