WITH marked AS (
  SELECT *, epoch_us(captured_at) - epoch_us(lag(captured_at) OVER crawl) > 120e6 AS opens
  FROM (SELECT DISTINCT * FROM listing_cards)
  WINDOW crawl AS (PARTITION BY crawl_id ORDER BY captured_at)
)
SELECT
  crawl_id, min(captured_at) AS session_start, max(captured_at) AS session_end,
  count(*) AS cards, min(page_no) AS first_page, max(page_no) AS last_page
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY crawl_id ORDER BY captured_at) AS session_no FROM marked)
GROUP BY crawl_id, session_no
