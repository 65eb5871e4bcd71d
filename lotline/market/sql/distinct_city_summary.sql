SELECT
  city, count(*) AS listings, count(amount) AS priced_listings,
  avg(amount) AS average_price, min(amount) AS min_price, max(amount) AS max_price
FROM latest_cards
WHERE city IS NOT NULL
GROUP BY city
