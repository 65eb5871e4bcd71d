WITH run_starts AS (
  SELECT *, lag(amount) OVER (PARTITION BY listing_id ORDER BY captured_at, card_id) AS old_amount
  FROM sightings
  WHERE amount IS NOT NULL
  QUALIFY amount IS DISTINCT FROM old_amount
)
SELECT
  card_id, listing_id, captured_at AS changed_at, old_amount, amount AS new_amount,
  amount::DOUBLE / nullif(old_amount, 0) AS price_ratio,
  (capture_date - lag(capture_date) OVER (PARTITION BY listing_id ORDER BY captured_at, card_id))::INT AS days_held
FROM run_starts
QUALIFY days_held IS NOT NULL
