WITH medians AS (
  SELECT city, neighborhood, count(*) AS listings, median(amount::DECIMAL(20, 4))::DOUBLE AS median_price
  FROM latest_cards
  WHERE city IS NOT NULL AND neighborhood <> '' AND amount IS NOT NULL
  GROUP BY city, neighborhood
  HAVING listings >= 3
)
SELECT
  city, row_number() OVER (PARTITION BY city ORDER BY median_price DESC, neighborhood)::INT AS position,
  neighborhood, listings, median_price
FROM medians
QUALIFY position <= 3
