WITH delivered AS (
  SELECT *, count(DISTINCT captured_at) OVER (PARTITION BY crawl_id, page_no) AS captures FROM listing_cards
)
SELECT
  crawl_id, search_id,
  count(DISTINCT card_id) AS cards,
  count(card_id) - cards AS repeated_rows,
  count(DISTINCT card_id) FILTER (epoch_us(received_at) - epoch_us(captured_at) > 3600e6) AS late_cards,
  count(DISTINCT page_no) AS pages,
  greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (page_no >= 1) AS missing_pages,
  count(DISTINCT page_no) FILTER (captures > 1) AS recaptured_pages,
  CASE
    WHEN search_id IS NULL THEN 'unlogged' WHEN cards = 0 THEN 'empty' WHEN missing_pages > 0 THEN 'gaps' ELSE 'ok'
  END AS status
FROM delivered
FULL JOIN crawls USING (crawl_id)
WHERE card_id IS NOT NULL OR delivers = 'cards'
GROUP BY crawl_id, search_id
