WITH renewals AS (
  SELECT *, epoch_us(published_at) - epoch_us(lag(published_at) OVER life) AS gap_micros
  FROM (SELECT DISTINCT listing_id, published_at FROM sightings WHERE published_at IS NOT NULL)
  WINDOW life AS (PARTITION BY listing_id ORDER BY published_at)
)
SELECT
  listing_id, count(*) - 1 AS renewals, min(published_at) AS first_published, max(published_at) AS last_published,
  min(gap_micros) // 1000000 AS shortest_gap_seconds
FROM renewals
GROUP BY listing_id
HAVING count(*) > 1
