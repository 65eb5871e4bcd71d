SELECT
  a.listing_id,
  row_number() OVER (PARTITION BY a.listing_id ORDER BY abs(b.amount - a.amount), b.listing_id)::INT AS position,
  b.listing_id AS comparable_id,
  (b.amount - a.amount)::DECIMAL(18, 2) AS price_gap
FROM latest_cards AS a
JOIN latest_cards AS b USING (neighborhood, city, base_type, bedrooms)
WHERE a.amount > 0 AND b.amount > 0 AND a.listing_id <> b.listing_id
QUALIFY position <= 5
