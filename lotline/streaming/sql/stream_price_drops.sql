SELECT
  listing_id,
  max(amount) AS peak_amount,
  last(amount ORDER BY captured_at, card_id) AS current_amount,
  max(captured_at) AS last_seen,
  current_amount::DOUBLE / peak_amount AS price_ratio
FROM sightings
WHERE amount > 0
GROUP BY listing_id
HAVING current_amount <= 0.95 * peak_amount::DECIMAL(24, 2)
