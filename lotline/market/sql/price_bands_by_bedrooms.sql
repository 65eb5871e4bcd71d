WITH bands AS (
  SELECT bedrooms, least(floor(amount)::BIGINT // 50000 * 50000, 1000000) AS band_from, count(*) AS listings
  FROM latest_cards
  WHERE amount IS NOT NULL
  GROUP BY ALL
)
SELECT
  *,
  sum(listings) OVER (PARTITION BY bedrooms ORDER BY band_from)
    / sum(listings) OVER (PARTITION BY bedrooms) AS cumulative_share
FROM bands
