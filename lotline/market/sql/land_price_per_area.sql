WITH land AS (
  SELECT
    *,
    regexp_extract(
      lower(title), '([0-9][0-9,]*(?:\.[0-9]+)?)[{space}]*(m2|m²|metros|cuerdas|cds)', ['size', 'unit']
    ) AS lot
  FROM latest_cards
  WHERE base_type IN ('Solar', 'Finca') AND amount > 0
)
SELECT
  listing_id, city, amount,
  try_cast(replace(lot.size, ',', '') AS DOUBLE) * if(lot.unit IN ('cuerdas', 'cds'), 3930.3956, 1) AS area_m2,
  amount / area_m2 AS price_per_m2
FROM land
WHERE area_m2 > 0
