SELECT
  min(listing_id) AS first_listing_id, neighborhood, city, amount,
  count(*) AS listings, count(DISTINCT firm) AS firms
FROM latest_cards
WHERE city IS NOT NULL AND base_type IS NOT NULL AND firm IS NOT NULL AND amount >= 10000
GROUP BY neighborhood, city, base_type, bedrooms, bathrooms, amount
HAVING firms >= 2
