SELECT
  search_id, count(*) AS cards, count(DISTINCT listing_id) AS listings,
  count(DISTINCT listing_id) FILTER (searches = 1) AS exclusive_listings,
  exclusive_listings / listings AS exclusive_share
FROM (
  SELECT *, count(DISTINCT search_id) OVER (PARTITION BY listing_id) AS searches
  FROM sightings
  JOIN crawls USING (crawl_id)
)
GROUP BY search_id
