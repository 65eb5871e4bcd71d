WITH compared AS (
  SELECT *, count(*) OVER peer_group AS peers, median(amount::DECIMAL(20, 4)) OVER peer_group AS middle
  FROM latest_cards
  WHERE city IS NOT NULL AND base_type IS NOT NULL AND amount IS NOT NULL
  WINDOW peer_group AS (PARTITION BY city, base_type)
)
SELECT
  listing_id, city, base_type, amount, peers, middle::DOUBLE AS peer_median,
  if(amount > middle, 'high', 'low') AS side
FROM compared
WHERE peers >= 5 AND (amount > 5 * middle OR 5 * amount < middle)
