WITH monthly AS (
  SELECT listing_id, city, amount, date_trunc('month', capture_date)::DATE AS month_start
  FROM sightings
  WHERE amount > 0
  QUALIFY row_number() OVER (PARTITION BY listing_id, month_start ORDER BY captured_at DESC, card_id DESC) = 1
),
ratios AS (
  SELECT b.city, b.month_start, count(*) AS pairs, exp(avg(ln(b.amount::DOUBLE / a.amount))) AS monthly_ratio
  FROM monthly AS a
  JOIN monthly AS b ON a.listing_id = b.listing_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
  WHERE b.city IS NOT NULL AND b.amount <= 2 * a.amount AND a.amount <= 2 * b.amount
  GROUP BY ALL
)
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY city ORDER BY month_start) AS price_index FROM ratios
