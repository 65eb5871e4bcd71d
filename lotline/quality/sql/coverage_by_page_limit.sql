WITH used AS (
  SELECT *, min(page_no) OVER (PARTITION BY search_id, listing_id) AS depth FROM sightings JOIN crawls USING (crawl_id)
),
per_page AS (
  SELECT page_no, count(*) AS cards, count(DISTINCT (search_id, listing_id)) FILTER (depth = page_no) AS new_finds
  FROM used
  GROUP BY page_no
)
SELECT
  *,
  sum(new_finds) OVER (ORDER BY page_no) / sum(new_finds) OVER () AS coverage,
  sum(cards) OVER (ORDER BY page_no) / sum(cards) OVER () AS effort
FROM per_page
