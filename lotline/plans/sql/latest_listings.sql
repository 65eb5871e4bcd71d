SELECT
  row_number() OVER (ORDER BY published_at DESC NULLS LAST, listing_id)::INT AS position,
  listing_id, published_at, title, price, location
FROM latest_cards
QUALIFY position <= 90
