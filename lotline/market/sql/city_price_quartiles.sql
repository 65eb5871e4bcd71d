SELECT
  city, base_type, count(*) AS listings,
  quantile_cont(amount::DOUBLE, 0.25) AS p25,
  quantile_cont(amount::DOUBLE, 0.5) AS median,
  quantile_cont(amount::DOUBLE, 0.75) AS p75
FROM latest_cards
WHERE city IS NOT NULL AND base_type IS NOT NULL AND amount IS NOT NULL
GROUP BY city, base_type
