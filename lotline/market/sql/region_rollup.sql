WITH placed AS (
  SELECT
    coalesce(region, 'Unknown') AS region, coalesce(municipality, 'Unknown') AS municipality,
    coalesce(a.city, 'Unknown') AS city, listing_id, amount
  FROM latest_cards AS l
  FULL JOIN search_areas AS a ON a.city = l.city
)
SELECT 'city' AS level, region, municipality, city, count(listing_id) AS listings, avg(amount) AS average_price
FROM placed GROUP BY ALL
UNION ALL
SELECT 'municipality', region, municipality, '', count(listing_id), avg(amount) FROM placed GROUP BY ALL
UNION ALL
SELECT 'region', region, '', '', count(listing_id), avg(amount) FROM placed GROUP BY ALL
UNION ALL
SELECT 'total', '', '', '', count(listing_id), avg(amount) FROM placed
