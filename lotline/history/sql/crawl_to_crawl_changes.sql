WITH shown AS (
  SELECT crawl_id, listing_id, amount FROM sightings
  QUALIFY row_number() OVER (PARTITION BY crawl_id, listing_id ORDER BY captured_at DESC, card_id DESC) = 1
),
pairs AS (
  SELECT *, lag(crawl_id) OVER (PARTITION BY search_id ORDER BY started_at, crawl_id) AS previous_crawl_id
  FROM crawls
  WHERE crawl_id IN (SELECT crawl_id FROM shown)
  QUALIFY previous_crawl_id IS NOT NULL
),
sides AS (
  SELECT *, unnest([crawl_id, previous_crawl_id]) AS side_id FROM pairs
),
compared AS (
  SELECT
    sides.crawl_id, search_id, previous_crawl_id, listing_id,
    bool_or(side_id = sides.crawl_id) AS is_now, bool_or(side_id = previous_crawl_id) AS was_before,
    count(DISTINCT amount) AS amounts
  FROM sides
  JOIN shown ON shown.crawl_id = side_id
  GROUP BY ALL
)
SELECT
  crawl_id, search_id, previous_crawl_id,
  count(*) FILTER (NOT was_before) AS added,
  count(*) FILTER (NOT is_now) AS dropped,
  count(*) FILTER (is_now AND was_before) AS kept,
  count(*) FILTER (amounts = 2) AS repriced
FROM compared
GROUP BY ALL
